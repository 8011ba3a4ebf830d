"""Streaming jobs that update tables incrementally as files land. Late-arriving rows are never dropped."""
