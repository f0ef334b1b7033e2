"""Queries that compute progress reports, norms and patterns from historical data."""

from pyspark.sql import DataFrame, SparkSession

from siteledger.analytics import estimates, fleet, norms, patterns, progress
from siteledger.analytics.name_matching import suggest_names
from siteledger.analytics.precedents import (
    compare_days_to_history,
    find_day_set_precedents,
)
from siteledger.analytics.relevance import rank_sites
from siteledger.analytics.similar_sites import find_similar_sites
from siteledger.operators.catalogue import work_names
from siteledger.operators.facts import since
from siteledger.sources.tables import Tables

#: Seed works for the standard site relevance ranking.
SEED_WORKS = ("Cable trench digging", "Screw pile driving", "Floor slab pouring")


def work_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work line's actual start, finish, longest pause and share of plan completed."""
    return progress.summarise_work_spans(_works(spark, data_dir))


def work_progress_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total, 7-day moving average and days remaining per work line and date."""
    return progress.compute_progress_curves(_works(spark, data_dir))


def derive_pulls_from_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each site's history into phases with a constant set of processed names."""
    return progress.split_into_phases(_works(spark, data_dir))


def longest_work_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's as-built critical chain."""
    return progress.find_critical_chains(_works(spark, data_dir))


def work_output_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily output norms per work type and unit."""
    return norms.compute_output_norms(_works(spark, data_dir))


def output_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells whose output is an outlier for their work type."""
    return norms.find_outliers(_works(spark, data_dir))


def monthly_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completed volume by unit, trade, work type and month, with subtotals."""
    return norms.roll_up_monthly_volumes(_works(spark, data_dir))


def fleet_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly peak number of sites using each machine type on the same day."""
    return fleet.compute_peak_demand(
        Tables.from_parquet(spark, data_dir).resource_names_mv
    )


def idle_resource_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a site reported machines but no work."""
    return fleet.find_idle_days(*Tables.from_parquet(spark, data_dir).fact_views())


def work_resource_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between work types and machine types on the same site day."""
    return fleet.mine_association_rules(
        *Tables.from_parquet(spark, data_dir).fact_views()
    )


def fit_resource_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the machine hours required per unit of each work type."""
    return fleet.resource_rates(*Tables.from_parquet(spark, data_dir).fact_views())


def work_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start order and lag in days for pairs of work types."""
    return patterns.compute_precedence(_works(spark, data_dir))


def frequent_work_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of work types performed on the same day."""
    return patterns.mine_frequent_itemsets(_works(spark, data_dir))


def frequent_work_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of work types, ordered by start date within each site."""
    return patterns.mine_frequent_sequences(_works(spark, data_dir))


def approx_name_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sites and site days that match each work name."""
    return estimates.estimate_name_coverage(_works(spark, data_dir))


def approx_output_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the amounts for each work type and machine type."""
    return estimates.estimate_amount_quantiles(
        *Tables.from_parquet(spark, data_dir).fact_views()
    )


def approx_common_work_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent daily sets of processed names."""
    return estimates.find_common_day_sets(_works(spark, data_dir))


def similar_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site, find up to five sites with the most similar work types."""
    return find_similar_sites(_works(spark, data_dir))


def rank_objects_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all sites by the relevance of their work to ``SEED_WORKS``."""
    return rank_sites(_works(spark, data_dir), SEED_WORKS)


def match_names_to_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each raw work name to the closest granulary catalogue name."""
    tables = Tables.from_parquet(spark, data_dir)
    return suggest_names(tables.works, work_names(tables))


def validate_schedules_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's work totals with other sites' days that have exactly the same works."""
    works = _works(spark, data_dir)
    return compare_days_to_history(schedules=works, history=works)


def work_set_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site's daily work sets, count how often all those works co-occur at other sites."""
    works = since(_works(spark, data_dir))
    return find_day_set_precedents(schedules=works, history=works)


def _works(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.from_parquet(spark, data_dir).works_names_mv
