"""Shared test helpers: row builders, pure-Python codecs, an edge-case dataset and row comparison."""
