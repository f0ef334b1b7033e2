"""Fleet utilisation: peak demand, idle days and associations between work and resource types."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.model import SITE_DAY_KEYS, ZERO_TOLERANCE
from siteledger.operators.facts import union_views, since


def compute_peak_demand(resources: DataFrame) -> DataFrame:
    """Compute the peak and mean daily number of sites using each resource type, by month.

    A site's active days in a month are encoded as a bitmask, so the only large shuffle has one
    narrow row per site, resource type and month.
    """
    active_resources = since(resources).where(
        F.col("granulary_name").isNotNull() & (F.col("fraction") > 0)
    )
    site_months = active_resources.groupBy(
        F.col("granulary_name").alias("resource_kind"),
        F.trunc("date", "MM").alias("month"),
        "object_id",
    ).agg(F.bit_or(F.expr("shiftleft(1, dayofmonth(date) - 1)")).alias("days"))
    daily_demand = F.array(*[F.expr(f"sum(bit_get(days, {day}))") for day in range(31)])
    monthly_demand = site_months.groupBy("resource_kind", "month").agg(
        daily_demand.alias("daily"),
        F.sum(F.bit_count("days")).alias("site_days"),
        F.count("*").alias("n_objects"),
    )
    peak = F.array_max("daily")
    return monthly_demand.select(
        "resource_kind",
        "month",
        peak.alias("peak_demand"),
        F.date_add("month", F.array_position("daily", peak).cast("int") - 1).alias(
            "peak_date"
        ),
        (F.col("site_days") / F.dayofmonth(F.last_day("month"))).alias("mean_demand"),
        "n_objects",
    )


def find_idle_days(works: DataFrame, resources: DataFrame) -> DataFrame:
    """Return site days with resources but no work, with the site's previous and next work dates.

    Each window partition has one row per date, so its size is bounded by the site's date range.
    """
    facts = union_views(
        works.select(*SITE_DAY_KEYS),
        resources.select(*SITE_DAY_KEYS, "name", "fraction"),
    )
    site_days = (
        since(facts)
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            F.bool_or("is_work").alias("worked"),
            F.count_distinct("name").alias("n_resources"),
            F.sum("fraction").alias("total"),
        )
    )
    site_window = Window.partitionBy("object_id")
    work_date = F.when(F.col("worked"), F.col("date"))
    nearest_work_dates = {
        "previous_work_date": F.max(work_date).over(site_window.orderBy("date")),
        "next_work_date": F.min(work_date).over(site_window.orderBy(F.desc("date"))),
    }
    return (
        site_days.withColumns(nearest_work_dates).where(~F.col("worked")).drop("worked")
    )


def mine_association_rules(works: DataFrame, resources: DataFrame) -> DataFrame:
    """Mine association rules from work types to resource types, over site days that report both.

    Each transaction holds a day's distinct catalogue names, so its size does not scale with row count.
    """
    name = F.col("granulary_name")
    transactions = (
        since(union_views(works, resources))
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            F.collect_set(F.when(F.col("is_work"), name)).alias("works"),
            F.collect_set(F.when(~F.col("is_work"), name)).alias("kinds"),
        )
        .where((F.size("works") > 0) & (F.size("kinds") > 0))
    )
    # Null acts as a wildcard, so one aggregation also yields marginal counts per work and resource type.
    wildcard = F.lit(None).cast("string")
    counts = (
        transactions.withColumn(
            "work_name", F.explode(F.array_append("works", wildcard))
        )
        .withColumn("resource_kind", F.explode(F.array_append("kinds", wildcard)))
        .groupBy("work_name", "resource_kind")
        .agg(
            F.count("*").alias("n_days"),
            F.count_distinct("object_id").alias("n_objects"),
        )
    )
    work_days = F.max("n_days").over(Window.partitionBy("work_name"))
    wildcard_confidence = F.when(F.col("work_name").isNull(), F.col("confidence"))
    resource_support = F.max(wildcard_confidence).over(
        Window.partitionBy("resource_kind")
    )
    return (
        counts.withColumn("confidence", F.col("n_days") / work_days)
        .withColumn("lift", F.col("confidence") / resource_support)
        .dropna(subset=["work_name", "resource_kind"])
    )


def resource_rates(
    works: DataFrame, resources: DataFrame, min_days: int = 10
) -> DataFrame:
    """Regress machine hours on work volume, using site days with a single work type.

    ``slope`` is the ordinary least squares estimate of hours per unit of work.
    """
    required_columns = ["granulary_name", "measurement_unit", "fraction"]
    works, resources = (
        since(view).dropna(subset=required_columns).distinct()
        for view in (works, resources)
    )
    single_work_days = (
        works.groupBy(
            *SITE_DAY_KEYS,
            F.col("granulary_name").alias("work_name"),
            "measurement_unit",
        )
        .agg(F.sum("fraction").alias("volume"))
        .withColumn("n_works", F.count("*").over(Window.partitionBy(*SITE_DAY_KEYS)))
        .where(F.col("n_works") == 1)
    )
    hours = resources.groupBy(
        *SITE_DAY_KEYS, F.col("granulary_name").alias("resource_kind")
    ).agg(F.sum("fraction").alias("hours"))
    return (
        single_work_days.join(hours, list(SITE_DAY_KEYS))
        .groupBy("work_name", "measurement_unit", "resource_kind")
        .agg(
            F.count("*").alias("n_days"),
            _snap_to_zero(F.regr_slope("hours", "volume")).alias("slope"),
            _snap_to_zero(F.regr_intercept("hours", "volume")).alias("intercept"),
            (F.max("volume") - F.min("volume") > 1e-6).alias("varies"),
        )
        .where((F.col("n_days") >= min_days) & F.col("varies"))
        .drop("varies")
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
