"""Ingestion of landed CSV files into staged and clean tables."""
