"""Queries that build, refresh and audit the stored data."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.jobs import repairs
from siteledger.jobs.fact_views import StoredViews, store_facts
from siteledger.jobs.schedule_cache import ScheduleCache
from siteledger.model import Level
from siteledger.operators.catalogue import get_classified_works
from siteledger.operators.facts import union_views, since
from siteledger.operators.journal import enrich_work_reports, resource_facts, work_facts
from siteledger.plans.scratch import create_scratch_folder
from siteledger.quality import journal, names, pivots
from siteledger.sources.tables import Tables

#: `schedule_cache_update` seeds the cache with rows dated before this cutoff.
CACHE_CUTOFF_DATE = datetime.date(2024, 6, 1)


def build_work_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the journal's work reports as work fact rows and read them back."""
    facts = work_facts(Tables.from_parquet(spark, data_dir))
    return store_facts(facts, create_scratch_folder(spark, "work-facts"))


def build_resource_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the journal's resource reports as resource fact rows and read them back."""
    facts = resource_facts(Tables.from_parquet(spark, data_dir))
    return store_facts(facts, create_scratch_folder(spark, "resource-facts"))


def refresh_fact_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the journal into working copies of both fact views and report the changes per site."""
    tables = Tables.from_parquet(spark, data_dir)
    views = StoredViews(spark, create_scratch_folder(spark, "views"))
    views.copy_from(tables)
    return views.refresh(tables)


def schedule_cache_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the schedule cache up to the cutoff, update it incrementally and return the new cells."""
    views = Tables.from_parquet(spark, data_dir).fact_views()
    cache = ScheduleCache(spark, create_scratch_folder(spark, "cache"))
    cache.rebuild(*[view.where(F.col("date") < CACHE_CUTOFF_DATE) for view in views])
    return cache.update(*views, arrived=since(union_views(*views), CACHE_CUTOFF_DATE))


def view_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work totals that differ between the stored view and the journal on resubmitted days."""
    tables = Tables.from_parquet(spark, data_dir)
    work_reports = enrich_work_reports(tables.work_completeness, tables, levels=())
    return journal.detect_drift(tables.works_names_mv, work_reports)


def journal_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with foreign key violations and count them per foreign key."""
    tables = Tables.from_parquet(spark, data_dir)
    return journal.check_foreign_keys(
        tables, create_scratch_folder(spark, "quarantine")
    )


def pivot_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's fact rows by whether the pivot drops them and for what reason."""
    return pivots.audit_dropped_rows(*Tables.from_parquet(spark, data_dir).fact_views())


def cell_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pivot cells that aggregate multiple rows or sites."""
    return pivots.find_cell_collisions(
        *Tables.from_parquet(spark, data_dir).fact_views()
    )


def level_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that map to multiple names at the next coarser level."""
    return names.find_mapping_conflicts(
        get_classified_works(Tables.from_parquet(spark, data_dir))
    )


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw work names that differ only in case, whitespace or Unicode composition."""
    return names.find_spelling_variants(Tables.from_parquet(spark, data_dir).works)


def name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of raw, processed and granulary names linked by classification."""
    tables = Tables.from_parquet(spark, data_dir)
    return names.find_name_families(
        get_classified_works(tables, [Level.PROCESSED, Level.GRANULARY])
    )


def apply_name_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing granulary names in the work view and count the recovered rows."""
    tables = Tables.from_parquet(spark, data_dir)
    return repairs.fill_granulary_names(tables, create_scratch_folder(spark, "filled"))


def merge_duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate sites and return per-site totals from the merged views."""
    tables = Tables.from_parquet(spark, data_dir)
    return repairs.merge_sites(tables, create_scratch_folder(spark, "merged"))
