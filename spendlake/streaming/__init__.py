"""Structured Streaming jobs.

No job sets a watermark, because late events must never be dropped. State that grows with the number of
events is stored in Parquet tables, and every job processes micro-batches idempotently.
"""
