"""Output sinks: Parquet tables and CSV exports with atomic commits."""
