"""Declared schemas, table readers and the ingest of landed and posted transactions."""
