"""Continuously maintained results over the submission feeds (Structured Streaming)."""
