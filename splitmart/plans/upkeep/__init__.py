"""Incremental updates to stored tables, avoiding full rebuilds."""
