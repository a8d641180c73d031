"""Data quality audits and constraint-enforced loads of the source tables."""
