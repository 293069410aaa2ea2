"""Structured Streaming jobs: running counts, watermarked windows, keyed upserts."""
