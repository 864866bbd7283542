"""Data sinks: Parquet tables with atomic commits, and their catalog registration."""
