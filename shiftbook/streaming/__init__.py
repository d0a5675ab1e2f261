"""Structured Streaming jobs that update tables incrementally as rosters and punches arrive."""
