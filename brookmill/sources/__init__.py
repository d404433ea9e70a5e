"""Data sources: topics, landing files and Parquet directories."""
