"""Structured Streaming jobs: incremental cleaning, dedup, windowed revenue, order state."""
