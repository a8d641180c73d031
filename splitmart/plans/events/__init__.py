"""Cleaning, repairing and exporting the clickstream."""
