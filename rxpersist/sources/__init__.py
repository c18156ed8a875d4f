"""Declared schemas, readers and writers for the study tables."""
