"""Data sources and sinks: the source database, the raw zone and Parquet tables."""
