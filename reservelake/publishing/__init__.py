"""The analytics layer: client-facing views and data shares."""
