"""Skew-tolerant joins, windows and quantiles, and the size checks that select their strategy."""
