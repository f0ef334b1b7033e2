"""Exact quantiles for groups too large for a single task.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module
first builds a histogram with narrow, ordered buckets. The bucket counts identify the buckets that
contain the target ranks, and only the distinct values in those buckets are sorted.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siteledger.plans.joins import splittable_join

#: Number of buckets per power of two. Values in the same bucket differ by less than 0.3%.
_BUCKETS_PER_OCTAVE = 256

#: Exceeds the magnitude of any double's binary exponent, so buckets of opposite sign never overlap.
_EXPONENT_OFFSET = 1100


def compute_exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    min_rows: int = 1,
) -> DataFrame:
    """Compute ``quantiles``, one column each, for every group with at least ``min_rows`` rows.

    Quantile ``p`` is linearly interpolated at position ``p * (n - 1)`` of the values in ascending
    order. Rows with a null value or group key are ignored.
    """
    counts = (
        df.dropna(subset=[*group_keys, value_column])
        .groupBy(*group_keys, F.col(value_column).cast("double").alias("_value"))
        .agg(F.count("*").alias("_count"))
        .withColumn("_bucket", ordered_bucket(F.col("_value")))
    )
    positions = {name: (F.col("_total") - 1) * p for name, p in quantiles.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy(*group_keys)
    target_buckets = (
        counts.groupBy(*group_keys, "_bucket")
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "_below": _count_before(group_window.orderBy("_bucket")),
                "_total": F.sum("_count").over(group_window),
            }
        )
        .where(F.col("_total") >= min_rows)
        .where(reduce(or_, map(_bucket_contains_rank, ranks)))
        .drop("_count")
    )
    bucket_window = Window.partitionBy(*group_keys, "_bucket").orderBy("_value")
    candidates = splittable_join(
        counts, target_buckets, [*group_keys, "_bucket"]
    ).withColumn("_below", F.col("_below") + _count_before(bucket_window))
    return candidates.groupBy(*group_keys).agg(
        *[
            _interpolate_quantile(position).alias(name)
            for name, position in positions.items()
        ]
    )


def ordered_bucket(value: Column) -> Column:
    """Return a log-scale bucket number that is monotonically non-decreasing in ``value``."""
    magnitude = F.floor((F.log2(F.abs(value)) + _EXPONENT_OFFSET) * _BUCKETS_PER_OCTAVE)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _count_before(window: WindowSpec) -> Column:
    return F.sum("_count").over(window) - F.col("_count")


def _bucket_contains_rank(rank: Column) -> Column:
    return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_count"))


def _interpolate_quantile(position: Column) -> Column:
    lower = F.max(F.when(_bucket_contains_rank(F.floor(position)), F.col("_value")))
    upper = F.max(F.when(_bucket_contains_rank(F.ceil(position)), F.col("_value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
