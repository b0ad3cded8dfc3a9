"""Sinks: Parquet tables partitioned by snapshot, CSV exports that read back unchanged."""
