"""Streaming jobs that update tables incrementally, handling late and duplicate rows."""
