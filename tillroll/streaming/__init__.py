"""Structured Streaming jobs that keep net lines, activity and summary current as sales land."""
