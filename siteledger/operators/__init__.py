"""Core operators for site search, schedule pagination, pull matching and pivoting."""
