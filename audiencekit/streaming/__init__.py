"""Structured Streaming jobs over the store's event feeds."""
