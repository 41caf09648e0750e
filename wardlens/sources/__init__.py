"""Readers and writers for admission files, key-count files, landing tables and outputs."""
