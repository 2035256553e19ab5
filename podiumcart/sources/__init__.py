"""Declared schemas, table readers, ingest and catalog loads, and storage helpers."""
