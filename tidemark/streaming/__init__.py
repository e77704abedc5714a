"""Structured Streaming jobs: topic in, watermarked windows and keyed state, snapshot and topic sinks out."""
