"""Statistics and models over a wide table of hospital scores."""
