"""Forecast the daily number of sites that will need each machine type."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.operators.facts import filter_by_date_range

#: Half-life of the exponentially weighted weekday baseline, which uses all weeks of history.
_HALF_LIFE_WEEKS = 26

#: Fraction of the deviation from baseline demand that carries over to the next day.
_PERSISTENCE = 0.96


def compute_daily_demand(resources: DataFrame) -> DataFrame:
    """Count the distinct sites reporting each ``resource_kind`` on each date as ``demand``."""
    return (
        resources.dropna(subset=["granulary_name", "date"])
        .groupBy(F.col("granulary_name").alias("resource_kind"), "date")
        .agg(F.count_distinct("object_id").alias("demand"))
    )


def forecast_demand(
    demand: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast the days after ``end_date`` from `compute_daily_demand` rows in the date range.

    Each forecast is the weekday's baseline, scaled by the last week's demand relative to baseline.
    The scale decays towards 1 to reflect current jobs finishing.
    """
    if (end_date - start_date).days < 6:
        raise ValueError("A forecast needs at least a week of history")
    age = F.datediff(F.lit(end_date), "date")
    decay = 0.5 ** (1 / _HALF_LIFE_WEEKS)

    def compute_weekday_mean(weekday: int) -> Column:
        ages = range(
            (end_date.weekday() - weekday) % 7, (end_date - start_date).days + 1, 7
        )
        weight = F.pow(F.lit(decay), F.floor(age / 7)) / sum(
            decay ** (days // 7) for days in ages
        )
        return F.sum(
            F.when(F.weekday("date") == weekday, weight * F.col("demand")).otherwise(0)
        )

    means = [compute_weekday_mean(weekday) for weekday in range(7)]
    last_week_demand = F.sum(F.when(age < 7, F.col("demand")).otherwise(0))
    baseline = F.array(*means)
    demand_ratio = F.coalesce(F.try_divide(last_week_demand, sum(means)), F.lit(1.0))
    demand_stats = (
        filter_by_date_range(demand, start_date, end_date)
        .groupBy("resource_kind")
        .agg(baseline.alias("usual"), demand_ratio.alias("busy"))
    )
    forecast_date = F.date_add(F.lit(end_date), F.col("ahead"))
    scale = 1 + (F.col("busy") - 1) * F.pow(F.lit(_PERSISTENCE), "ahead")
    return demand_stats.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    ).select(
        "resource_kind",
        forecast_date.alias("date"),
        (F.col("usual")[F.weekday(forecast_date)] * scale).alias("predicted"),
    )
