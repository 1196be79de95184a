"""Declared schemas, readers and sinks of the feeds and result tables."""
