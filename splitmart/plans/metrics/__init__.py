"""Descriptive metrics per variant."""
