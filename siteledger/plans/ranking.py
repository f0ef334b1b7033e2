"""Rank rows without moving an entire table or skewed group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.arrays import constant_array
from siteledger.plans.scratch import materialize


def with_global_row_number(
    df: DataFrame, order_by: str | list[Column | str], output_column: str
) -> DataFrame:
    """Add a zero-based global row number, ordered by ``order_by``, as ``output_column``.

    The rows are globally sorted and materialized so that a task retry cannot renumber them. Only
    one summary row per partition is collected, to convert local positions into global ones.
    """
    sorted_df = materialize(
        df.orderBy(order_by).withColumns(
            {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    start_rows = accumulate((size for _, size, _ in partition_stats), initial=0)
    for (partition_id, _, min_id), start_row in zip(partition_stats, start_rows):
        offsets[partition_id] = start_row - min_id
    row_number = F.col("_place") + constant_array(offsets, "bigint")[F.col("_part")]
    return sorted_df.withColumn(output_column, row_number).drop("_part", "_place")


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``position`` column.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per
    group regardless of the group's size.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)
