"""Structured Streaming jobs: the stream source, the sink and continuous consumers."""
