"""Declared schemas, table readers, output folders and snapshots."""
