"""Structured Streaming jobs over the play and update topics."""
