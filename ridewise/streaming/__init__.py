"""Live station counts with Structured Streaming."""
