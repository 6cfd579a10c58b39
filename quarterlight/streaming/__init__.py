"""Structured Streaming jobs that keep staging, outbox and report tables current."""
