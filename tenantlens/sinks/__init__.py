"""Output sinks for job results: Parquet tables with atomic commits."""
