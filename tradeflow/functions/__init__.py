"""Column expressions: time buckets, exact decimals, JSON fields."""
