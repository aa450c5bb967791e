"""Structured Streaming load of landed raw files into the trusted layer."""
