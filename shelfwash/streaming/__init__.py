"""Structured Streaming jobs on the feeds. Each can be stopped at any point and resumed."""
