"""Structured Streaming jobs that incrementally update features, price predictions and error metrics."""
