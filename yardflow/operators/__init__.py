"""General-purpose DataFrame operators that remain exact and parallel on heavily skewed data."""
