"""Structured Streaming jobs: landing the topic and keeping silver current."""
