"""Readers and writers for external data: paginated feeds, web APIs and files."""
