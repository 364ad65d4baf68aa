"""Structured Streaming jobs over the live feeds. Each can be stopped and restarted at any point."""
