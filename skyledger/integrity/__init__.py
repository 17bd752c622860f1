"""Validate the catalog against the library files and repair inconsistencies."""
