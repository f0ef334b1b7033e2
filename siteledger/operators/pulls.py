"""Pulls: sets of works that a planner expects to occur together on one site day.

A pull's *exact days* are the site days whose set of work names, at the pull's level, equals the
pull's. Order and duplicates within a pull do not matter, rows with a null name at that level are
ignored when matching, and an amount of zero still counts as work done. All pulls are evaluated in
a single query plan, so the number of scans does not grow with the number of pulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.arrays import name_set
from siteledger.model import (
    SITE_DAY_KEYS,
    FACT_COLUMNS,
    PIVOT_KEYS,
    SITE_LINE_KEYS,
    TABLE_SCHEMAS,
    AnyLevel,
    CustomLevel,
    Level,
    resolve_level,
)
from siteledger.operators.facts import (
    union_views,
    filter_complete_rows,
    day_sets,
    aggregate_mean_cells,
)
from siteledger.operators.pivot import Pivots
from siteledger.plans.joins import interval_join, splittable_join
from siteledger.sources.tables import create_local_dataframe


def create_pull_table(
    spark: SparkSession,
    pulls: Sequence[Sequence[str]],
    resources: Sequence[str] = (),
    level: AnyLevel = Level.GRANULARY,
) -> DataFrame:
    """Create a pulls DataFrame from lists of work names. ``pull_id`` is the index in ``pulls``."""
    if any(isinstance(names, str) for names in (resources, *pulls)):
        raise TypeError(
            "Each pull, and the resources, must be a list of names rather than a name"
        )
    level_column = resolve_level(level).column
    rows = [
        (pull_id, level_column, list(works), list(resources))
        for pull_id, works in enumerate(pulls)
    ]
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["pulls"])


def get_pull_sets(pulls: DataFrame) -> DataFrame:
    """Return the ``pull_id``, ``name_level`` and sorted, deduplicated ``works`` of each pull."""
    return pulls.select("pull_id", "name_level", name_set("works").alias("works"))


def join_matching_pulls(
    work_sets: DataFrame, pulls: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``pull_id`` of each pull that exactly matches ``name_level`` and ``day_works``."""
    pull_sets = get_pull_sets(pulls).withColumnRenamed("works", "day_works")
    return work_sets.join(pull_sets, ["name_level", "day_works"], how)


def exact_days(
    works: DataFrame,
    pulls: DataFrame,
    levels: Sequence[Level | CustomLevel] = tuple(Level),
) -> DataFrame:
    """Return one row per pull and exact day, with that day's work row count.

    Pass only the ``levels`` that the pulls use to avoid reading the other level columns.
    """
    return join_matching_pulls(day_sets(works, levels), pulls).select(
        "pull_id", *SITE_DAY_KEYS, "n_rows"
    )


def find_unmatched_pulls(pulls: DataFrame, days: DataFrame) -> DataFrame:
    """Return the original rows of the pulls that have no exact day in ``days``."""
    return pulls.join(days.select("pull_id").distinct(), "pull_id", "left_anti")


def is_requested_resource(requested_column: str) -> Column:
    """Check whether ``name`` is in ``requested_column``. A null or empty array matches any name."""
    requests_all = F.coalesce(F.array_size(requested_column), F.lit(0)) == 0
    return requests_all | F.array_contains(requested_column, F.col("name"))


def get_rows_on_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Return the distinct fact view rows on each pull's exact ``days``.

    Duplicates share a site day, so deduplication reuses the join's partitioning.
    """
    matched = df.join(days.select("pull_id", *SITE_DAY_KEYS), list(SITE_DAY_KEYS))
    return matched.distinct().select("pull_id", *FACT_COLUMNS)


def get_resources_from_first_day(
    resources: DataFrame, pulls: DataFrame, days: DataFrame
) -> DataFrame:
    """Return each pull's distinct resource rows dated on or after any exact day at their site.

    Only the first exact day is needed, and each row is joined only to the pulls that request it.
    """
    # Wrap the name in a struct to make the join null-safe.
    resource_rows, requested = (
        df.withColumn("_name", F.struct("name"))
        for df in (resources, _get_requested_resources(resources, pulls, days))
    )
    matched = _join_from_first_day(resource_rows, requested.drop("name"), "_name")
    return matched.distinct().select("pull_id", *FACT_COLUMNS)


def build_pull_rows(
    works: DataFrame, resources: DataFrame, pulls: DataFrame, days: DataFrame
) -> DataFrame:
    """Build each pull's schedule rows in long format. ``full_fraction`` is the planned total."""
    facts = union_views(
        get_rows_on_days(works, days),
        get_resources_from_first_day(resources, pulls, days),
    )
    return facts.select(
        "pull_id",
        "is_work",
        *FACT_COLUMNS,
        F.col("physical_volume").alias("full_fraction"),
    )


def pull_schedules(
    works: DataFrame,
    resources: DataFrame,
    pulls: DataFrame,
    days: DataFrame,
    separate_sites: bool = False,
) -> Pivots:
    """Build one pivot per pull: works on its exact days and resources from the first one onwards.

    Rows are deduplicated. Lines of sites with the same name are merged unless ``separate_sites``.
    """
    pull_rows = build_pull_rows(works, resources, pulls, days)
    return Pivots(
        aggregate_mean_cells(pull_rows, _cell_keys(separate_sites)), ["pull_id"]
    )


def anchored_pull_schedules(
    works: DataFrame,
    resources: DataFrame,
    pulls: DataFrame,
    days: DataFrame,
    separate_sites: bool = False,
) -> Pivots:
    """Like `pull_schedules`, but each exact day shows the mean resource usage on or after it."""
    work_sums = filter_complete_rows(get_rows_on_days(works, days)).select(
        "pull_id",
        *SITE_LINE_KEYS,
        "date",
        F.col("fraction").alias("_sum"),
        F.lit(1).alias("_count"),
    )
    anchor_days = _with_requested_resources(
        days.select("pull_id", *SITE_DAY_KEYS), pulls
    )
    remaining_usage = _compute_remaining_usage(
        resources, _get_requested_resources(resources, pulls, days)
    )
    resource_sums = interval_join(anchor_days, remaining_usage, "object_id").where(
        is_requested_resource("_wanted")
    )
    cells = (
        union_views(work_sums, resource_sums)
        .groupBy(*_cell_keys(separate_sites), "date")
        .agg((F.sum("_sum") / F.sum("_count")).alias("fraction"))
    )
    return Pivots(cells, ["pull_id"])


def _cell_keys(separate_sites: bool) -> list[str]:
    return ["pull_id", *(["object_id"] if separate_sites else []), *PIVOT_KEYS]


def _with_requested_resources(days: DataFrame, pulls: DataFrame) -> DataFrame:
    requested = pulls.select("pull_id", F.col("resources").alias("_wanted"))
    return splittable_join(days, requested, "pull_id")


def _get_requested_resources(
    resources: DataFrame, pulls: DataFrame, days: DataFrame
) -> DataFrame:
    """Return each pull's requested resource names per site, with its first exact day there."""
    first_days = days.groupBy("pull_id", "object_id").agg(
        F.min("date").alias("_first_day")
    )
    site_resources = resources.groupBy("object_id", "name").agg(
        F.max("date").alias("_last_day")
    )
    return (
        splittable_join(
            site_resources, _with_requested_resources(first_days, pulls), "object_id"
        )
        .where(
            is_requested_resource("_wanted")
            & (F.col("_last_day") >= F.col("_first_day"))
        )
        .select("object_id", "name", "pull_id", "_first_day")
    )


def _join_from_first_day(
    df: DataFrame, first_days: DataFrame, name_column: str
) -> DataFrame:
    """Join on site and name, keeping rows dated on or after ``_first_day``.

    Including the name in the join key reduces site skew and keeps each line in one partition.
    """
    joined = df.join(first_days, ["object_id", name_column])
    return joined.where(F.col("date") >= F.col("_first_day"))


def _compute_remaining_usage(resources: DataFrame, requested: DataFrame) -> DataFrame:
    """Compute the reverse cumulative sum and row count of each resource line by date.

    Each total is valid from the day after the line's previous date through its own date. An exact
    day therefore matches a single interval instead of joining to all later rows.
    """
    first_days = requested.groupBy("object_id", "name").agg(
        F.min("_first_day").alias("_first_day")
    )
    daily_usage = (
        _join_from_first_day(filter_complete_rows(resources), first_days, "name")
        .distinct()
        .groupBy(*SITE_LINE_KEYS, "_first_day", "date")
        .agg(F.sum("fraction").alias("_sum"), F.count("*").alias("_count"))
    )
    desc_window = Window.partitionBy(*SITE_LINE_KEYS).orderBy(F.desc("date"))

    def reverse_cumsum(column: str) -> Column:
        return (
            F.sum(column)
            .over(desc_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias(column)
        )

    interval_start = F.date_add(F.lead("date").over(desc_window), 1)
    return daily_usage.select(
        *SITE_LINE_KEYS,
        F.coalesce(interval_start, "_first_day").alias("from_date"),
        F.col("date").alias("to_date"),
        reverse_cumsum("_sum"),
        reverse_cumsum("_count"),
    )
