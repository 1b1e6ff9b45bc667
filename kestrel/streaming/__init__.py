"""Structured Streaming jobs that keep Silver, rule scores and judge verdicts current."""
