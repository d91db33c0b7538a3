"""Structured Streaming versions of the batch jobs, restartable from a checkpoint."""
