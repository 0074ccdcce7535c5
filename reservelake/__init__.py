"""Load, transform, validate and publish actuarial model results with Apache Spark."""
