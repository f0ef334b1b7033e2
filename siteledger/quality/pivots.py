"""Data quality checks for pivots: dropped rows and cells that aggregate multiple rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.model import SITE_DAY_KEYS, HISTORY_START, LINE_KEYS, PIVOT_KEYS
from siteledger.operators.batching import get_work_date_ranges
from siteledger.operators.facts import (
    union_views,
    filter_complete_rows,
    reorder_for_compression,
    since,
)
from siteledger.plans.joins import splittable_join


def audit_dropped_rows(works: DataFrame, resources: DataFrame) -> DataFrame:
    """Count and sum each site's view rows by outcome: "kept" in its schedule, or a drop reason."""
    date = F.col("date")
    null_status = (
        F.when(F.greatest(*[F.isnull(column) for column in LINE_KEYS]), "null_key")
        .when(F.isnull("fraction"), "null_fraction")
        .otherwise("kept")
    )
    daily_totals = (
        union_views(works, resources)
        .groupBy(*SITE_DAY_KEYS, "is_work", null_status.alias("defect"))
        .agg(F.count("*").alias("n_rows"), F.sum("fraction").alias("total"))
    )
    # Work rows that pass the first two checks define the date range, so they always fall within it.
    outcome = (
        F.when(date.isNull(), "null_date")
        .when(date < HISTORY_START, "before_start")
        .when(F.isnull("from_date"), "no_works")
        .when(~date.between(F.col("from_date"), F.col("to_date")), "outside_range")
        .otherwise(F.col("defect"))
    )
    return (
        splittable_join(
            daily_totals, get_work_date_ranges(since(works)), "object_id", "left"
        )
        .groupBy("object_id", "is_work", outcome.alias("outcome"))
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))
    )


def find_cell_collisions(works: DataFrame, resources: DataFrame) -> DataFrame:
    """Find pivot cells with multiple source rows, and their mean before and after deduplication.

    Schedules report ``mean_all`` and pulls report ``mean_distinct``. ``n_objects > 1`` means
    that sites with the same name were merged.
    """
    cell_keys = [*PIVOT_KEYS, "date"]
    complete_rows = reorder_for_compression(
        filter_complete_rows(union_views(works, resources))
    )
    # Most cells have one row, so drop them before aggregating. Putting object_name first speeds
    # up the window sort.
    cell_window = Window.partitionBy(
        *dict.fromkeys(["object_name", "date", *cell_keys])
    )
    value_counts = (
        complete_rows.repartition("object_name", "date", "name")
        .withColumn("in_cell", F.count("*").over(cell_window))
        .where(F.col("in_cell") > 1)
        .groupBy(*cell_keys, "object_id", "fraction")
        .agg(F.count("*").alias("copies"))
    )
    return (
        value_counts.groupBy(*cell_keys)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_distinct"),
            F.count_distinct("object_id").alias("n_objects"),
            (F.sum(F.col("fraction") * F.col("copies")) / F.sum("copies")).alias(
                "mean_all"
            ),
            F.avg("fraction").alias("mean_distinct"),
        )
        .where(F.col("n_rows") > 1)
    )
