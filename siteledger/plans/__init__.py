"""Query plan building blocks that preserve parallelism on skewed data."""
