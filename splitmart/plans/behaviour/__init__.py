"""Shopper behaviour and user journey reports."""
