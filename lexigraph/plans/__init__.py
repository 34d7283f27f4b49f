"""Table-backed jobs: each takes a session and a folder of Parquet tables."""
