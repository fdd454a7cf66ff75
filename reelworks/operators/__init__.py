"""General-purpose DataFrame operators that preserve parallelism on heavily skewed data."""
