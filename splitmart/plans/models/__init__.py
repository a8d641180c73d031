"""Regression, prediction and segmentation of exposed users."""
