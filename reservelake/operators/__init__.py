"""Transformations between the raw, silver, curated and analytics layers."""
