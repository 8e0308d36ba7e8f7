"""Structured Streaming jobs that keep bars, features and cleaned rows current."""
