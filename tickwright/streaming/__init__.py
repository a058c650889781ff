"""Structured Streaming jobs: incremental refresh, scheduled append, correction upserts, reject log, counts."""
