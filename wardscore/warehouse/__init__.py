"""Build the star schema from raw data and keep it up to date."""
