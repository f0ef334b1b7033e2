"""Queries that train a model on historical data and compare its predictions with held-out data."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.model import SITE_DAY_KEYS
from siteledger.models import fleet_forecast, site_types
from siteledger.models.drafts import ScheduleDrafter, get_site_tasks
from siteledger.models.durations import DurationModel, compute_line_durations
from siteledger.models.machine_hours import (
    MachineHoursModel,
    sum_daily_hours,
    count_daily_tasks,
)
from siteledger.models.name_classifier import NameClassifier, get_labelled_works
from siteledger.models.recommender import ResourceRecommender, get_names_by_site
from siteledger.operators.facts import filter_by_date_range
from siteledger.plans.scratch import materialize
from siteledger.sources.tables import Tables

#: The machine hours model is trained on days before this date.
HOURS_CUTOFF = datetime.date(2024, 3, 1)

#: Inclusive date range used to train the fleet demand forecast.
DEMAND_TRAINING_PERIOD = (datetime.date(2023, 1, 1), datetime.date(2024, 6, 2))

#: Inclusive date range of the schedules used to train and evaluate the schedule drafter.
VIEW_PERIOD = (datetime.date(2023, 1, 1), datetime.date(2024, 6, 30))


def classify_work_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the granulary name of each held-out or unclassified work."""
    works = materialize(get_labelled_works(Tables.from_parquet(spark, data_dir)))
    is_train = F.col("label").isNotNull() & ~_is_held_out("work_id")
    classifier = NameClassifier.fit(works.where(is_train))
    return classifier.predict(works.where(~is_train)).select(
        "work_id", "label", "predicted"
    )


def predict_resource_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted machine hours for each site day on or after ``HOURS_CUTOFF``."""
    works, resources = Tables.from_parquet(spark, data_dir).fact_views()
    examples = materialize(
        count_daily_tasks(works).join(sum_daily_hours(resources), list(SITE_DAY_KEYS))
    )
    is_train = F.col("date") < HOURS_CUTOFF
    return MachineHoursModel.fit(examples.where(is_train)).predict(
        examples.where(~is_train)
    )


def predict_work_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted working days for each work line at the held-out sites."""
    line_durations = materialize(
        compute_line_durations(Tables.from_parquet(spark, data_dir).works_names_mv)
    )
    is_test = _is_held_out("object_id")
    return DurationModel.fit(line_durations.where(~is_test)).predict(
        line_durations.where(is_test)
    )


def draft_site_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted start and finish of each work type at the held-out sites."""
    works = filter_by_date_range(
        Tables.from_parquet(spark, data_dir).works_names_mv, *VIEW_PERIOD
    )
    tasks = materialize(get_site_tasks(works))
    is_test = _is_held_out("object_id")
    return ScheduleDrafter.fit(tasks.where(~is_test)).draft(tasks.where(is_test))


def recommend_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five machine types for each held-out site and flag those it actually used."""
    tables = Tables.from_parquet(spark, data_dir)
    works = materialize(get_names_by_site(tables.works_names_mv, "work"))
    resources = materialize(
        get_names_by_site(tables.resource_names_mv, "resource_kind")
    )
    is_test = _is_held_out("object_id")
    recommender = ResourceRecommender.fit(
        works.where(~is_test), resources.where(~is_test)
    )
    actual_usage = resources.where(is_test).withColumn("used", F.lit(True))
    return (
        recommender.recommend(works.where(is_test))
        .join(actual_usage, ["object_id", "resource_kind"], "left")
        .select(
            "object_id",
            "position",
            "resource_kind",
            F.col("used").isNotNull().alias("used"),
        )
    )


def cluster_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into six types by their mix of trades."""
    works = Tables.from_parquet(spark, data_dir).works_names_mv
    return site_types.cluster_profiles(site_types.build_trade_profiles(works))


def forecast_fleet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted demand per machine type for the four weeks after training."""
    demand = fleet_forecast.compute_daily_demand(
        Tables.from_parquet(spark, data_dir).resource_names_mv
    )
    return (
        fleet_forecast.forecast_demand(demand, *DEMAND_TRAINING_PERIOD)
        .join(
            demand.where(F.col("date") > DEMAND_TRAINING_PERIOD[1]),
            ["resource_kind", "date"],
            "left",
        )
        .fillna({"demand": 0})
        .select("resource_kind", "date", F.col("demand").alias("actual"), "predicted")
    )


def _is_held_out(id_column: str) -> Column:
    """Flag ids divisible by five, which are held out to evaluate the model on unseen data."""
    return F.col(id_column) % 5 == 0
