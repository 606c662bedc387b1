"""Structured Streaming jobs: ingest, current-status upsert, running rates, daily counts.

Every job keeps its progress in a checkpoint folder and writes each micro-batch
idempotently under its batch id, so a restart that replays a batch rewrites the
same output instead of adding to it.
"""
