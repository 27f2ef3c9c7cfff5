"""Structured Streaming jobs over posts and message envelopes."""
