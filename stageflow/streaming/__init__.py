"""Structured Streaming versions of the jobs, restartable from their checkpoints."""
