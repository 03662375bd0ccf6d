"""Structured Streaming: feed loaders through foreachBatch, sliding window counts."""
