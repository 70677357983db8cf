"""Structured Streaming jobs that write to the warehouse exactly once."""
