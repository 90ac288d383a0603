"""Incremental, checkpointed versions of the pipelines (Structured Streaming)."""
