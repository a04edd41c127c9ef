"""Structured Streaming jobs.

Mail can arrive weeks late and must still be counted, so no job uses a watermark. State is kept in
RocksDB or in tables, and batch processing is idempotent, so any batch can be safely retried.
"""
