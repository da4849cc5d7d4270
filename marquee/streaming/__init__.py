"""Structured Streaming jobs with checkpointed progress and state."""
