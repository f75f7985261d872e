"""Readers: the log's tables, as batches or streams, and the live-service connector."""
