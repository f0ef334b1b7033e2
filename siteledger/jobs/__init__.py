"""Batch jobs that write exports, logs, fact views and the schedule cell cache."""
