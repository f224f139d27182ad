"""Structured Streaming jobs: replayed sources, watermarked windows and joins, keyed state."""
