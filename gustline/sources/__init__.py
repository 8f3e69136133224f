"""Data sources and sinks: CSV folders, Parquet archives and published tables."""
