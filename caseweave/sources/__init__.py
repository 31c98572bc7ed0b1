"""Schemas, readers, writers and persisted state."""
