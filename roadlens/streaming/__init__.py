"""Structured Streaming jobs over arriving extract files and the report feed."""
