"""Readers and writers for input tables, delivered files, run folders and persisted tables."""
