"""Structured Streaming variants of the hub load and the JSON flattening."""
