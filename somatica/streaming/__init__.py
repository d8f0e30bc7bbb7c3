"""Structured Streaming variants of the stateless parsers."""
