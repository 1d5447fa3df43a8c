"""Structured Streaming jobs that keep tables current from logs read as streams."""
