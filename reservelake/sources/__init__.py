"""Data sources and sinks: stage directories, text files and Parquet tables."""
