"""Structured Streaming jobs: file ingestion with checkpoints, audited idempotent micro-batches,
schema growth, and continuous upserts into curated tables."""
