"""Filters and aggregations for the work and resource fact views, which share a schema."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import sorted_set
from siteledger.model import (
    SITE_DAY_KEYS,
    HISTORY_START,
    LEVEL_COLUMNS,
    LINE_KEYS,
    SITE_LINE_KEYS,
    Level,
)
from siteledger.plans.sizing import repartition_by_row_count


def filter_by_sites(df: DataFrame, object_ids: Sequence[int]) -> DataFrame:
    """Keep rows for the given sites. The predicate is pushed down to the scan."""
    return df.where(F.col("object_id").isin(list(object_ids)))


def since(df: DataFrame, start_date: datetime.date = HISTORY_START) -> DataFrame:
    """Keep rows dated on or after ``start_date``."""
    return df.where(F.col("date") >= start_date)


def filter_by_date_range(
    df: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Keep rows dated between ``start_date`` and ``end_date``, inclusive."""
    return df.where(F.col("date").between(start_date, end_date))


def filter_by_names(
    df: DataFrame, names: Sequence[str], column: str = "name"
) -> DataFrame:
    """Keep rows whose ``column`` exactly matches one of ``names``."""
    if isinstance(names, str):
        raise TypeError("Expected a list of names rather than a name")
    return df.where(F.col(column).isin(list(names)))


def with_work_flag(df: DataFrame, is_work: bool) -> DataFrame:
    """Add an ``is_work`` column that flags the rows as works or resources."""
    return df.withColumn("is_work", F.lit(is_work))


def union_views(works: DataFrame, resources: DataFrame) -> DataFrame:
    """Union work and resource rows with an ``is_work`` flag. Duplicates are kept."""
    return with_work_flag(works, True).unionByName(
        with_work_flag(resources, False), allowMissingColumns=True
    )


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Keep rows that can be pivoted: those with non-null line keys, date and amount."""
    return df.dropna(subset=[*LINE_KEYS, "date", "fraction"])


def reorder_for_compression(df: DataFrame) -> DataFrame:
    """Place correlated columns next to each other to improve shuffle compression."""
    leading_columns = ("is_work", "measurement_unit", *reversed(LEVEL_COLUMNS), "name")
    existing_columns = [name for name in leading_columns if name in df.columns]
    return df.select(*dict.fromkeys([*existing_columns, *df.columns]))


def aggregate_mean_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average ``fraction`` over the complete rows, producing one cell per key and date."""
    return (
        filter_complete_rows(df)
        .groupBy(*keys, "date")
        .agg(F.avg("fraction").alias("fraction"))
    )


def aggregate_cells_by_line(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `aggregate_mean_cells` with all cells of a line in the same partition.

    Nearly every cell comes from a single row, so map-side aggregation would fill task memory
    without shrinking the shuffle. Downstream grouping by line needs no additional shuffle.

    A task holds all cells of its partition, so rows are counted eagerly to keep partitions small.
    """
    # Exclude the double key: Spark normalises doubles when grouping, which would add a shuffle.
    partition_keys = [key for key in keys if key != "physical_volume"]
    return aggregate_mean_cells(
        repartition_by_row_count(
            reorder_for_compression(filter_complete_rows(df)),
            df.count(),
            *partition_keys,
        ),
        keys,
    )


def build_work_cells(works: DataFrame) -> DataFrame:
    """Build the cells of every site's work lines from `HISTORY_START` onwards."""
    return aggregate_cells_by_line(since(works), SITE_LINE_KEYS)


def day_sets(works: DataFrame, levels: Sequence[Level] = tuple(Level)) -> DataFrame:
    """Collect the set of work names per site day at each of ``levels``, in a single aggregation.

    The output columns are ``object_id``, ``date``, ``n_rows``, ``name_level`` and ``day_works``.
    Each set is sorted and non-empty. Its size is bounded by the number of distinct names at the
    level, regardless of the day's row count.
    """
    days = (
        works.where(F.col("date").isNotNull())
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            *[sorted_set(level.column).alias(level.column) for level in levels],
        )
    )
    level_columns = [level.column for level in levels]
    return days.unpivot(
        [*SITE_DAY_KEYS, "n_rows"], level_columns, "name_level", "day_works"
    ).where(F.size("day_works") > 0)


def count_day_sets(
    works: DataFrame, levels: Sequence[Level] = tuple(Level)
) -> DataFrame:
    """Count the site days (``n_days``) per ``name_level`` and ``day_works``."""
    grouped_sets = day_sets(works, levels).groupBy("name_level", "day_works")
    return grouped_sets.agg(F.count("*").alias("n_days"))
