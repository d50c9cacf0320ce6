"""Data sources and sinks: Parquet folders, a relational database and the request topic."""
