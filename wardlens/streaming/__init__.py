"""Reports and tables updated incrementally with Structured Streaming."""
