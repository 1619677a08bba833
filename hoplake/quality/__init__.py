"""Data quality checks and data cleaning."""
