"""Declared schemas of the raw exports, file readers and writers, catalog."""
