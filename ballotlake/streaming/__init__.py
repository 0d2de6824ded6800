"""Structured Streaming ingest jobs with checkpointed, restartable state."""
