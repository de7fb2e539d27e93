"""Parquet tables: creation, appends with schema growth, atomic replacement, audit log, layout jobs."""
