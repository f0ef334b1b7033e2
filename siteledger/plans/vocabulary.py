"""Collect small results, such as pivot dates, to the driver with a row limit."""

from pyspark.sql import DataFrame, Row


def collect_sorted(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df`` sorted by its first column, or return None if it exceeds ``max_rows`` rows."""
    rows = df.orderBy(df.columns[0]).limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None
