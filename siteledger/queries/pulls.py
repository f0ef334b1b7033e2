"""Queries that process the requests in the ``pulls`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.analytics import norms
from siteledger.history import SiteHistory
from siteledger.jobs.miss_log import log_misses
from siteledger.jobs.sheets import drop_empty_cells, read_sheets, write_sheets
from siteledger.model import CustomLevel
from siteledger.operators import coverage, pulls, selection, validation
from siteledger.plans.scratch import materialize, create_scratch_folder
from siteledger.sources.tables import Tables


def materialize_exact_days(tables: Tables) -> DataFrame:
    """Materialize the exact-match days of all pulls for reuse across multiple joins."""
    return materialize(pulls.exact_days(tables.works_names_mv, tables.pulls))


def exact_pull_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the site days whose set of works exactly matches a pull's works."""
    tables = Tables.from_parquet(spark, data_dir)
    return pulls.exact_days(tables.works_names_mv, tables.pulls)


def pull_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format work and resource rows used to build each pull's schedule."""
    tables = Tables.from_parquet(spark, data_dir)
    return pulls.build_pull_rows(
        *tables.fact_views(), tables.pulls, materialize_exact_days(tables)
    )


def pull_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the works on each pull's exact-match days and the resources used from then on.

    Unmatched pulls are logged.
    """
    history = SiteHistory.from_parquet(spark, data_dir)
    log_path = create_scratch_folder(spark, "misses")
    return history.pull_schedules(history.tables.pulls, log_path=log_path).cells


def pull_schedules_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull schedules with the mean resource usage on or after each exact-match day."""
    history = SiteHistory.from_parquet(spark, data_dir)
    return history.pull_schedules(history.tables.pulls, anchored=True).cells


def unmatched_pulls_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the pulls with no exact-match day and return this run's log entries."""
    tables = Tables.from_parquet(spark, data_dir)
    unmatched_pulls = pulls.find_unmatched_pulls(
        tables.pulls, pulls.exact_days(tables.works_names_mv, tables.pulls)
    )
    return log_misses(unmatched_pulls, create_scratch_folder(spark, "misses"))


def explain_unmatched_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each unmatched pull has no exact-match day."""
    tables = Tables.from_parquet(spark, data_dir)
    return coverage.explain_misses(tables.works_names_mv, tables.pulls)


def days_covering_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the site days that include all of a pull's works, and list any additional works."""
    tables = Tables.from_parquet(spark, data_dir)
    return coverage.covering_days(tables.works_names_mv, tables.pulls)


def objects_covering_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites whose history includes all of a pull's works, regardless of date."""
    tables = Tables.from_parquet(spark, data_dir)
    return coverage.find_covering_sites(tables.works_names_mv, tables.pulls)


def nearest_work_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three daily work sets most similar to each pull, as fallbacks if it is unmatched."""
    tables = Tables.from_parquet(spark, data_dir)
    return coverage.nearest_sets(tables.works_names_mv, tables.pulls)


def pull_level_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the days matched by processed-name pulls at the processed and granulary levels."""
    tables = Tables.from_parquet(spark, data_dir)
    return coverage.evaluate_level_fallback(tables.works_names_mv, tables.pulls)


def validated_pull_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work totals for the exact-match days that pass validation.

    A day is valid if every requested work made progress and nothing else added to its total.
    """
    tables = Tables.from_parquet(spark, data_dir)
    exact_days = materialize_exact_days(tables)
    return validation.compute_validated_totals(
        *tables.fact_views(), tables.pulls, exact_days
    )


def pull_resource_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine types and hours used on each pull's exact-match days."""
    tables = Tables.from_parquet(spark, data_dir)
    return norms.compute_resource_norms(
        tables.resource_names_mv, materialize_exact_days(tables)
    )


def export_pull_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one pivot sheet per pull, log unmatched pulls, and read back the non-empty cells."""
    history = SiteHistory.from_parquet(spark, data_dir)
    output_dir = create_scratch_folder(spark, "sheets")
    log_path = create_scratch_folder(spark, "misses")
    write_sheets(
        history.pull_schedules(history.tables.pulls, log_path=log_path), output_dir
    )
    return drop_empty_cells(read_sheets(spark, output_dir))


def export_validated_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each pull's validated days to a training sheet and read back the non-empty cells.

    Unmatched pulls are logged.
    """
    history = SiteHistory.from_parquet(spark, data_dir)
    output_dir = create_scratch_folder(spark, "sheets")
    log_path = create_scratch_folder(spark, "misses")
    write_sheets(
        history.validated_days(history.tables.pulls, log_path=log_path), output_dir
    )
    return drop_empty_cells(read_sheets(spark, output_dir)).withColumnRenamed(
        "cells", "totals"
    )


def custom_level_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pull's sites and count their exact-match days, matching on raw work names."""
    tables = Tables.from_parquet(spark, data_dir)
    raw_name_level = CustomLevel(column="name", catalogue=tables.works, link="id_work")
    requests = tables.pulls.withColumn("name_level", F.lit(raw_name_level.column))
    matched_sites = selection.find_sites_by_pull_works(tables, requests, raw_name_level)
    exact_days = pulls.exact_days(tables.works_names_mv, requests, [raw_name_level])
    return (
        exact_days.unionByName(matched_sites, allowMissingColumns=True)
        .groupBy("pull_id", "object_id")
        .agg(
            F.bool_or(F.isnull("date")).alias("found"),
            F.count("date").alias("exact_days"),
        )
    )
