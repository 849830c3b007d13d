"""Typed sources and sinks for the freight tables."""
