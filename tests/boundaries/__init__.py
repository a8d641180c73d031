"""Synthetic boundary cases for each job, with hand-computed expected results."""
