"""Structured Streaming versions of the counting and diff jobs, restartable from a checkpoint."""
