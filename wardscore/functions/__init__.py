"""Column expressions for string parsing, topic matching and exact means."""
