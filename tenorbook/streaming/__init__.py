"""Structured Streaming jobs that incrementally update stored tables.

Results are independent of message order, micro-batch boundaries and restarts. No watermark is set,
because late messages must still be processed and late duplicates must still be detected. Deduplication
state is therefore retained indefinitely, on disk in RocksDB.
"""
