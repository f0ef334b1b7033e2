"""Filter exact-match days to those that are valid samples for a pull.

A day's cells cover its works and the resources requested by the pull. A work or resource cell
counts towards a requested work if their names match at the pull's level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.arrays import name_set
from siteledger.model import SITE_DAY_KEYS, LEVEL_COLUMNS, PIVOT_KEYS, ZERO_TOLERANCE
from siteledger.operators.facts import (
    union_views,
    filter_complete_rows,
    aggregate_mean_cells,
)
from siteledger.operators.pulls import is_requested_resource
from siteledger.plans.joins import splittable_join

_PULL_DAY_KEYS = ["pull_id", *SITE_DAY_KEYS]


def compute_work_totals(
    works: DataFrame, resources: DataFrame, pulls: DataFrame, days: DataFrame
) -> DataFrame:
    """Sum each pull's cells by ``work_name`` for each of its exact-match ``days``."""
    return _filter_days(_aggregate_totals(works, resources, pulls, days), F.lit(True))


def compute_non_zero_totals(
    works: DataFrame, resources: DataFrame, pulls: DataFrame, days: DataFrame
) -> DataFrame:
    """Return `compute_work_totals` for the days where every requested work has a non-zero total."""
    return _filter_days(
        _aggregate_totals(works, resources, pulls, days), _all_works_non_zero()
    )


def compute_validated_totals(
    works: DataFrame, resources: DataFrame, pulls: DataFrame, days: DataFrame
) -> DataFrame:
    """Return `compute_non_zero_totals` for the days whose unmatched cells, if any, sum to zero."""
    is_valid = _all_works_non_zero() & (
        _count_non_zero_totals(F.isnull("work_name")) == 0
    )
    return _filter_days(_aggregate_totals(works, resources, pulls, days), is_valid)


def _aggregate_totals(
    works: DataFrame, resources: DataFrame, pulls: DataFrame, days: DataFrame
) -> DataFrame:
    """Sum cells per pull, site, day and work. Unmatched cells are grouped under a null name."""
    pull_params = pulls.select(
        "pull_id",
        F.col("name_level").alias("_level"),
        name_set("works").alias("_works"),
        F.col("resources").alias("_resources"),
    )
    pull_days = splittable_join(days.select(*_PULL_DAY_KEYS), pull_params, "pull_id")
    facts = (
        filter_complete_rows(union_views(works, resources))
        .join(pull_days, list(SITE_DAY_KEYS))
        .where(F.col("is_work") | is_requested_resource("_resources"))
        .drop("_resources")
        .distinct()
    )
    name_at_level = F.coalesce(
        *[F.when(F.col("_level") == level, F.col(level)) for level in LEVEL_COLUMNS]
    )
    return (
        aggregate_mean_cells(
            facts, ["pull_id", "object_id", "_level", "_works", *PIVOT_KEYS]
        )
        .groupBy(
            *_PULL_DAY_KEYS,
            F.size("_works").alias("n_works"),
            F.when(F.array_contains("_works", name_at_level), name_at_level).alias(
                "work_name"
            ),
        )
        .agg(F.sum("fraction").alias("total"))
    )


def _filter_days(totals: DataFrame, condition: Column) -> DataFrame:
    filtered = totals.withColumn("kept", condition).where(
        F.col("kept") & F.isnotnull("work_name")
    )
    return filtered.select(*_PULL_DAY_KEYS, "work_name", "total")


def _all_works_non_zero() -> Column:
    return _count_non_zero_totals(F.isnotnull("work_name")) == F.col("n_works")


def _count_non_zero_totals(condition: Column) -> Column:
    """Count the non-zero totals that satisfy ``condition`` for each pull, site and day.

    Each window partition has at most one row per requested work, plus one for unmatched cells.
    """
    return F.count_if(condition & (F.abs("total") > ZERO_TOLERANCE)).over(
        Window.partitionBy(*_PULL_DAY_KEYS)
    )
