"""Structured Streaming jobs that incrementally update ratings, predictions, error reports and the model."""
