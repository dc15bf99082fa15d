"""Readers and writers for external data sources: agency downloads, staged tables and lookup files."""
