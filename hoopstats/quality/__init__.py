"""Data quality checks and reports for landed files and loaded tables."""
