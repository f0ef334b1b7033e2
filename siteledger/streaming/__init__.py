"""Structured Streaming jobs that incrementally update stored results as reports arrive.

Reports can arrive months late, so the jobs use no watermarks and never drop late data. Results
depend only on the input rows, not on arrival order, micro-batch boundaries or restarts.
"""
