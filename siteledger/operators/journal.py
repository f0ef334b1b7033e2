"""Denormalise the journal of reports into fact view rows.

A report references a journal day, which references a schedule, which references a site. A report
has no site if any of these foreign keys fails to resolve.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.model import FACT_COLUMNS, LEVEL_COLUMNS, TABLE_SCHEMAS, Level
from siteledger.operators.catalogue import get_classified_works
from siteledger.operators.facts import union_views
from siteledger.plans.joins import splittable_join
from siteledger.sources.tables import Tables


def get_journal_days(tables: Tables) -> DataFrame:
    """Return ``date``, ``object_id`` and ``object_name`` for each ``id_object_day`` with a site."""
    days = tables.object_day.select(
        F.col("id").alias("id_object_day"), "id_object_schedules", "date"
    )
    schedules = tables.object_schedules.select(
        F.col("id").alias("id_object_schedules"),
        F.col("id_building_object").alias("object_id"),
    )
    sites = tables.building_objects.select(
        F.col("id").alias("object_id"), F.col("name").alias("object_name")
    )
    return days.join(schedules.join(sites, "object_id"), "id_object_schedules").select(
        "id_object_day", "date", "object_id", "object_name"
    )


def enrich_work_reports(
    reports: DataFrame, tables: Tables, levels: Sequence[Level] = tuple(Level)
) -> DataFrame:
    """Add site, date, name and plan columns to work reports, one row per work classification.

    Passing fewer ``levels`` omits the other levels' columns and skips their lookups.
    """
    site_reports = reports.select(*TABLE_SCHEMAS["work_completeness"].names).join(
        get_journal_days(tables), "id_object_day"
    )
    return splittable_join(
        site_reports, get_classified_works(tables, levels), "id_work"
    )


def work_facts(tables: Tables) -> DataFrame:
    """Convert work reports to fact view rows."""
    return enrich_work_reports(tables.work_completeness, tables).select(*FACT_COLUMNS)


def resource_facts(tables: Tables) -> DataFrame:
    """Convert resource reports to fact view rows.

    Null level names fall back to the resource name, because pivots would otherwise drop the rows.
    """
    resources = tables.basic_resources.select(
        F.col("id").alias("id_resource"),
        "name",
        *[F.coalesce(column, "name").alias(column) for column in LEVEL_COLUMNS],
        "physical_volume",
        "measurement_unit",
    )
    reports = tables.resource_usage.select("id_resource", "id_object_day", "fraction")
    site_reports = reports.join(get_journal_days(tables), "id_object_day")
    return site_reports.join(resources, "id_resource").select(*FACT_COLUMNS)


def build_journal_facts(tables: Tables) -> DataFrame:
    """Convert work and resource reports to fact view rows with an ``is_work`` flag."""
    return union_views(work_facts(tables), resource_facts(tables))
