"""I/O for versioned tables, CSV deliveries, CSV exports and shared scratch space."""
