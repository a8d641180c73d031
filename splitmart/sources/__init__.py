"""Readers and writers for files, landed CSV feeds, keyed tables and the warehouse."""
