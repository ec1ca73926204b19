"""Readers and writers for topic dumps and typed tables."""
