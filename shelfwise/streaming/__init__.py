"""Structured Streaming views of the daily sales feed."""
