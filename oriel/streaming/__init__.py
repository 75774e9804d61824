"""Structured Streaming jobs: incremental classification, feature upserts,
running daily counts and idempotent merges of arriving batches."""
