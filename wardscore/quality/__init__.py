"""Data quality checks for the raw table and the stored star schema."""
