"""Multi-step jobs that orchestrate loading, transformation and publishing."""
