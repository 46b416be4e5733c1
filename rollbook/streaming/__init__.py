"""Structured Streaming jobs: running daily totals, correction upserts, and a
summary refresh applied micro-batch by micro-batch."""
