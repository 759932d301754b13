"""Declared schemas, table readers and writers, and model storage."""
