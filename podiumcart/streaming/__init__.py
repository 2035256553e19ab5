"""Structured Streaming jobs and the keyed result table they keep current."""
