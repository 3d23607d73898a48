"""I/O for Parquet tables, JSON Lines shards, job outputs and scratch storage."""
