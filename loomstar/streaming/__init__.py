"""Structured Streaming: keep the warehouse current as reports arrive."""
