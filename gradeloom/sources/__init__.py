"""Data sources: Parquet input tables and uploaded course files."""
