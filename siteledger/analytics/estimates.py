"""Fast summary statistics for exploring the work and resource views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.model import SITE_DAY_KEYS, LEVEL_COLUMNS, Level
from siteledger.operators.facts import union_views, count_day_sets, since
from siteledger.plans.scratch import materialize_with_metrics

#: A HyperLogLog sketch with ``2 ** 12`` registers has a standard error of 1.6%.
_SKETCH_BITS = 12

#: The relative rank error of an approximate quantile is at most ``1 / _QUANTILE_ACCURACY``.
_QUANTILE_ACCURACY = 1000


def estimate_name_coverage(works: DataFrame) -> DataFrame:
    """Estimate distinct site and site-day counts for each name, by month and overall ("all").

    Rows are sketched once, grouped by their three name levels and month. Per-name and overall
    counts are then computed by merging those sketches.
    """
    sketches = (
        since(works)
        .groupBy(*LEVEL_COLUMNS, F.trunc("date", "MM").alias("month"))
        .agg(
            F.hll_sketch_agg("object_id", _SKETCH_BITS).alias("sites"),
            F.hll_sketch_agg(F.xxhash64(*SITE_DAY_KEYS), _SKETCH_BITS).alias("days"),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        sketches.unpivot(
            ["month", "sites", "days"], list(LEVEL_COLUMNS), "name_level", "name"
        )
        .where(F.col("name").isNotNull())
        .withColumn("period", F.explode(periods))
        .groupBy("name_level", "name", "period")
        .agg(
            _estimate("sites").alias("n_objects"),
            _estimate("days").alias("n_object_days"),
        )
    )


def estimate_amount_quantiles(works: DataFrame, resources: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile amounts for each work or resource type."""
    group_keys = ["is_work", "granulary_name", "measurement_unit"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "fraction", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        union_views(works, resources)
        .dropna(subset=[*group_keys, "fraction"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_rows"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_common_day_sets(
    works: DataFrame, level: Level = Level.PROCESSED, min_share: float = 0.0015
) -> DataFrame:
    """Return the complete day sets that account for at least ``min_share`` of all site days.

    These are the pulls with the most historical matches. Building the day sets dominates the cost
    of this job and exact counting adds little overhead, so the counts are not approximated.
    """
    counts, metrics = materialize_with_metrics(
        count_day_sets(works, [level]), days=F.sum("n_days")
    )
    common_sets = counts.where(F.col("n_days") >= min_share * (metrics["days"] or 0))
    return common_sets.select(F.col("day_works").alias("works"), "n_days")


def _estimate(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
