"""Structured Streaming jobs: file sources, checkpointed sinks, per-batch writers and runners."""
