"""Readers and writers for the panel tables."""
