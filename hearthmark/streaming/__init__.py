"""Structured Streaming jobs. Each job stores its tables and checkpoint in a single output directory."""
