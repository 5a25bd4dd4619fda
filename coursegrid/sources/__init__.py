"""Readers and writers for the platform tables."""
