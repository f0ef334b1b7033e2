"""Per-site progress analytics: as-built spans, progress curves, phases and the critical chain.

Every window partition and array holds either one entry per date of a line or site, or a fixed-size
block. Their sizes are therefore bounded by the date range, regardless of a site's row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.model import SITE_LINE_KEYS, ZERO_TOLERANCE, Level
from siteledger.operators.facts import day_sets, since, build_work_cells
from siteledger.plans.scratch import materialize, materialize_with_metrics

#: A line is complete when its remaining planned volume is at most this value.
COMPLETION_TOLERANCE = 1e-6


def summarise_work_spans(works: DataFrame) -> DataFrame:
    """Summarise the active dates, longest gap and completion ratio of each line with progress."""
    active_date = F.when(F.col("fraction") > ZERO_TOLERANCE, F.col("date"))
    previous_active_date = F.max(active_date).over(
        Window.partitionBy(*SITE_LINE_KEYS)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    planned_volume = F.col("physical_volume")
    return (
        build_work_cells(works)
        .withColumn("pause", F.datediff(active_date, previous_active_date) - 1)
        .groupBy(*SITE_LINE_KEYS)
        .agg(
            F.min(active_date).alias("start_date"),
            F.max(active_date).alias("finish_date"),
            F.count(active_date).alias("active_days"),
            F.coalesce(F.max("pause"), F.lit(0)).alias("longest_pause"),
            F.sum("fraction").alias("done"),
        )
        .where(F.col("active_days") > 0)
        .withColumn(
            "done_share", F.when(planned_volume > 0, F.col("done") / planned_volume)
        )
    )


def compute_progress_curves(works: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each line's running total, rolling daily rate and days remaining at that rate, by date."""
    line_window = Window.partitionBy(*SITE_LINE_KEYS).orderBy("day")
    curves = (
        build_work_cells(works)
        .withColumn("day", F.unix_date("date"))
        .select(
            *SITE_LINE_KEYS,
            "date",
            F.sum("fraction").over(line_window).alias("done_to_date"),
            (
                F.sum("fraction").over(line_window.rangeBetween(1 - window_days, 0))
                / window_days
            ).alias("pace"),
        )
    )
    remaining_volume = F.col("physical_volume") - F.col("done_to_date")
    days_left = F.when(remaining_volume <= COMPLETION_TOLERANCE, 0.0).when(
        F.col("pace") > ZERO_TOLERANCE, remaining_volume / F.col("pace")
    )
    return curves.withColumn("days_left", days_left)


def split_into_phases(works: DataFrame, level: Level = Level.PROCESSED) -> DataFrame:
    """Split each site's history into runs of work days with the same set of names at ``level``."""
    site_window = Window.partitionBy("object_id").orderBy("date")
    is_new_phase = ~F.col("day_works").eqNullSafe(F.lag("day_works").over(site_window))
    return (
        day_sets(since(works), [level])
        .withColumn("changed", is_new_phase)
        .withColumn("phase", F.count_if("changed").over(site_window).cast("int"))
        .groupBy("object_id", "phase", F.col("day_works").alias("works"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_days"),
        )
    )


def find_critical_chains(
    works: DataFrame, intervals_per_block: int = 20_000
) -> DataFrame:
    """Find each site's chain of non-overlapping tasks with the longest total duration.

    A task is identified by name and planned volume, and spans its first to last date with positive
    output. Ties are broken by fewest tasks. Tasks with the same dates are interchangeable, so each
    site's date intervals are deduplicated before the search.

    Intervals are processed in blocks of about ``intervals_per_block``. The only search state passed
    between blocks is the best chain for each finish date.
    """
    active_works = since(works).where(
        F.col("name").isNotNull() & (F.col("fraction") > 0)
    )
    intervals = (
        active_works.groupBy("object_id", "name", "physical_volume")
        .agg(F.min("date").alias("start"), F.max("date").alias("finish"))
        .groupBy("object_id", "start", "finish")
        .agg(F.count("*").alias("n_tasks"))
    )
    blocks, metrics = materialize_with_metrics(
        _group_into_finish_blocks(materialize(intervals), intervals_per_block),
        last=F.max("block"),
    )
    initial_chains = F.array(_chain_struct(F.lit(0), F.lit(0))).cast(
        "array<struct<days:int,minus_tasks:int>>"
    )
    sites = blocks.groupBy("object_id").agg(
        F.sum("n_tasks").alias("n_tasks"),
        _count_days_inclusive(F.min("start"), F.max("finish")).alias("span_days"),
        initial_chains.alias("best"),
    )
    for block_index in range((metrics["last"] or 0) + 1):
        block = blocks.where(F.col("block") == block_index).select("object_id", "steps")
        sites = (materialize(sites) if block_index else sites).join(
            block, "object_id", "left"
        )
        best = F.coalesce(F.aggregate("steps", "best", _extend_best_chains), "best")
        sites = sites.withColumn("best", best).drop("steps")
    chain = F.element_at("best", -1)
    return sites.select(
        "object_id",
        "n_tasks",
        chain["days"].alias("chain_days"),
        (-chain["minus_tasks"]).alias("chain_tasks"),
        "span_days",
    )


def _count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    return F.datediff(end, start) + 1


def _group_into_finish_blocks(
    intervals: DataFrame, intervals_per_block: int
) -> DataFrame:
    """Group intervals into ``steps`` by finish date, and consecutive steps into blocks.

    Each interval is annotated with ``n_before``, the number of its site's finish dates before its start.
    """
    running_window = Window.partitionBy("object_id").orderBy("date")
    date_index = (
        intervals.unpivot("object_id", ["start", "finish"], "end", "date")
        .groupBy("object_id", "date")
        .agg(F.count_if(F.col("end") == "finish").alias("n"))
        .select(
            "object_id",
            "date",
            (F.count_if(F.col("n") > 0).over(running_window) - F.sign("n"))
            .cast("int")
            .alias("n_before"),
            F.floor(
                (F.sum("n").over(running_window) - F.col("n")) / intervals_per_block
            ).alias("block"),
        )
    )
    for endpoint, lookup_column in (("start", "n_before"), ("finish", "block")):
        dates = date_index.select(
            "object_id", F.col("date").alias(endpoint), lookup_column
        )
        intervals = intervals.join(dates, ["object_id", endpoint])
    agg_exprs = [F.sum("n_tasks").alias("n_tasks"), F.min("start").alias("start")]
    tasks = F.collect_list(
        F.struct("n_before", _count_days_inclusive("start", "finish").alias("days"))
    )
    steps = F.sort_array(F.collect_list(F.struct("finish", "tasks")))
    return (
        intervals.groupBy("object_id", "block", "finish")
        .agg(tasks.alias("tasks"), *agg_exprs)
        .groupBy("object_id", "block")
        .agg(steps.alias("steps"), F.max("finish").alias("finish"), *agg_exprs)
    )


def _chain_struct(days: Column, negated_task_count: Column) -> Column:
    return F.struct(days.alias("days"), negated_task_count.alias("minus_tasks"))


def _extend_best_chains(best: Column, step: Column) -> Column:
    """Run one weighted interval scheduling step; ``best[k]`` is the best chain for the first k finish dates."""

    def build_chain_ending_with(task: Column) -> Column:
        prefix_chain = best[task["n_before"]]
        return _chain_struct(
            prefix_chain["days"] + task["days"], prefix_chain["minus_tasks"] - 1
        )

    longest_chain = F.array_max(F.transform(step["tasks"], build_chain_ending_with))
    return F.array_append(best, F.greatest(F.element_at(best, -1), longest_chain))
