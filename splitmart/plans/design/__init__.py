"""Variant assignment and experiment design validation."""
