"""Data quality checks for rows that joins, pivots and exact lookups silently drop or merge."""
