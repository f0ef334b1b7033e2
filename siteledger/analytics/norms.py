"""Cross-site norms: daily output, output outliers, monthly volumes and resource requirements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.model import SITE_DAY_KEYS, SITE_LINE_KEYS, ZERO_TOLERANCE
from siteledger.operators.facts import build_work_cells
from siteledger.operators.pulls import get_rows_on_days
from siteledger.plans.joins import splittable_join
from siteledger.plans.quantiles import compute_exact_quantiles
from siteledger.plans.scratch import materialize

_TYPICAL_WORK_KEYS = ["granulary_name", "measurement_unit"]
_ROLLUP_COLUMNS = ["measurement_unit", "typed_lvl2_name", "granulary_name", "month"]


def compute_output_norms(works: DataFrame) -> DataFrame:
    """Compute the mean and exact p10, p50 and p90 per work type, over cells with positive output."""
    cells = materialize(
        build_work_cells(works)
        .where(F.col("fraction") > ZERO_TOLERANCE)
        .select(*_TYPICAL_WORK_KEYS, "object_id", "fraction")
    )
    means = cells.groupBy(*_TYPICAL_WORK_KEYS).agg(
        F.count("*").alias("n_cells"),
        F.count_distinct("object_id").alias("n_objects"),
        F.avg("fraction").alias("mean_output"),
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return means.join(
        compute_exact_quantiles(cells, _TYPICAL_WORK_KEYS, "fraction", quantiles),
        _TYPICAL_WORK_KEYS,
    )


def find_outliers(
    works: DataFrame, mad_threshold: float = 10.0, min_cells: int = 20
) -> DataFrame:
    """Return cells more than ``mad_threshold`` median absolute deviations from their work type's median.

    Work types with fewer than ``min_cells`` cells or a zero median absolute deviation are skipped.
    """
    cells = materialize(build_work_cells(works))
    medians = materialize(
        compute_exact_quantiles(
            cells, _TYPICAL_WORK_KEYS, "fraction", {"usual": 0.5}, min_cells
        )
    )
    abs_deviation = F.abs(F.col("fraction") - F.col("usual"))
    deviations = splittable_join(cells, medians, _TYPICAL_WORK_KEYS).withColumn(
        "distance", abs_deviation
    )
    mads = compute_exact_quantiles(
        deviations, [*_TYPICAL_WORK_KEYS, "usual"], "distance", {"spread": 0.5}
    )
    return (
        splittable_join(
            cells,
            materialize(mads.where(F.col("spread") > ZERO_TOLERANCE)),
            _TYPICAL_WORK_KEYS,
        )
        .where(abs_deviation - mad_threshold * F.col("spread") > 1e-6)
        .select(*SITE_LINE_KEYS, "date", "fraction", "usual", "spread")
    )


def roll_up_monthly_volumes(works: DataFrame) -> DataFrame:
    """Roll up completed volume by unit, trade, work type and month, with subtotals at each ``depth``.

    Volumes are never summed across units. Cells are pre-aggregated by site, so only the aggregated
    rows are expanded for the four grouping sets.
    """
    site_months = (
        build_work_cells(works)
        .withColumn("month", F.trunc("date", "MM"))
        .groupBy(*_ROLLUP_COLUMNS, "object_id")
        .agg(F.sum("fraction").alias("volume"), F.count("*").alias("n_cells"))
    )
    grouping_sets = [
        _ROLLUP_COLUMNS[:size] for size in range(1, len(_ROLLUP_COLUMNS) + 1)
    ]
    totals = site_months.groupingSets(grouping_sets, *_ROLLUP_COLUMNS).agg(
        (len(_ROLLUP_COLUMNS) - 1 - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("volume").alias("volume"),
        F.sum("n_cells").alias("n_cells"),
        F.count_distinct("object_id").alias("n_objects"),
    )
    return totals.select("depth", *_ROLLUP_COLUMNS, "volume", "n_cells", "n_objects")


def compute_resource_norms(resources: DataFrame, days: DataFrame) -> DataFrame:
    """Compute usage frequency and hours per resource type on each pull's exact-match days."""
    group_keys = ["pull_id", "resource_kind"]
    valid_resources = resources.dropna(subset=["granulary_name", "fraction"])
    daily_usage = materialize(
        get_rows_on_days(valid_resources, days)
        .groupBy(
            "pull_id", F.col("granulary_name").alias("resource_kind"), *SITE_DAY_KEYS
        )
        .agg(F.sum("fraction").alias("use"))
        .drop(*SITE_DAY_KEYS)
    )
    return (
        daily_usage.groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_days"),
            F.avg("use").alias("mean_use"),
            F.max("use").alias("max_use"),
        )
        .join(
            compute_exact_quantiles(
                daily_usage, group_keys, "use", {"median_use": 0.5}
            ),
            group_keys,
        )
        .join(days.groupBy("pull_id").agg(F.count("*").alias("all_days")), "pull_id")
        .withColumn("day_share", F.col("n_days") / F.col("all_days"))
        .select(*group_keys, "n_days", "day_share", "mean_use", "median_use", "max_use")
    )
