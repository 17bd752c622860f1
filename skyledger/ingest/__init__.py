"""Ingest landing files into the catalog, assigning ids and library paths."""
