"""Readers and writers for source tables, working tables, file contents and directory trees."""
