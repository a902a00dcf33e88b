"""Incremental versions of the daily reductions with Structured Streaming."""
