"""Structured Streaming jobs. Each returns a configured writer, so the caller chooses the trigger."""
