"""Readers and writers for tables, tab-separated text and the landing directory."""
