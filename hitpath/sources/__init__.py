"""Readers and loaders for the session export, backend orders and lookups."""
