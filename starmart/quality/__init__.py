"""Data quality checks for staging and the stored star schema, and build impact analysis."""
