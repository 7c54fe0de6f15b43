"""Readers and writers for tables, CSV datasets, stored objects and small files."""
