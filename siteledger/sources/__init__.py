"""Readers and writers for input tables, stored tables, databases, JSON replies and CSV sheets."""
