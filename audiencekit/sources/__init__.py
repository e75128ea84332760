"""Readers for the store's tables and the plugin-side tables."""

from audiencekit.sources.store import Store, scan_store

__all__ = ["Store", "scan_store"]
