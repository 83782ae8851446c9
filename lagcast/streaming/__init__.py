"""Structured Streaming jobs: a live daily rollup and run requests served as they arrive."""
