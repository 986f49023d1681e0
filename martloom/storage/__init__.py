"""The warehouse's Parquet tables and their restartable write operations."""
