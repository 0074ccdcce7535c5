"""Read-only reports: actuarial analyses, data quality checks, and usage and cost monitoring."""
