"""Data sources and sinks: input tables, topics, Parquet tables and databases."""
