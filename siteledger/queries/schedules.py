"""Queries that find sites and fetch, reshape or export their schedules."""

from pyspark.sql import DataFrame, SparkSession

from siteledger.analytics.companions import find_most_correlated_resources
from siteledger.history import SiteHistory
from siteledger.jobs import exports
from siteledger.jobs.paged_export import PagedExport
from siteledger.jobs.sheets import read_sheets, write_sheets
from siteledger.model import DEFAULT_PAGE_SIZE, NO_LIMIT, Level
from siteledger.operators import pivot
from siteledger.operators.facts import union_views
from siteledger.operators.schedules import (
    summarize_pages,
    get_schedule_rows,
    build_schedules,
)
from siteledger.plans.scratch import create_scratch_folder
from siteledger.sources.tables import Tables
from siteledger.warehouse.upkeep import Warehouse

# Site ids, catalogue ids and names used by the standard searches.
LISTED_SITES = (2, 3, 4, 5)
TYPICAL_WORK_IDS = (5, 6, 7, 10, 50, 23, 545, 156)
RESOURCE_IDS = (1, 2, 4, 5, 6, 7)
TYPICAL_WORKS = (
    "Cable trench digging",
    "Micropile (Ø180, grouted) driving",
    "Watchman's hut bricklaying",
)
WELDING_EQUIPMENT = ("Arc welder",)
TRADES = ("Earthworks", "Piling", "Отделка")
HEAVY_EQUIPMENT = ("Crawler crane", "Bulldozer")
GROUND_TRADES = ("Earthworks", "Concrete")
POURING_AND_DIGGING = ("Floor slab pouring", "Cable trench digging")
TRENCH_AND_SLAB_WORKS = (
    "cable trench staking",
    "cable trench stripping",
    "cable trench digging",
    "cable trench backfilling",
    "cable trench compacting",
    "floor slab shuttering",
    "floor slab reinforcing",
    "floor slab pouring",
    "floor slab curing",
    "floor slab striking",
)


def schedules_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schedules for the listed sites, in pages of fewer than 5,000 work rows."""
    history = SiteHistory.from_parquet(spark, data_dir)
    return history.schedules_of(LISTED_SITES, page_size=5000).cells


def schedules_by_work_or_resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated schedules for sites matching a listed typical work id or resource id."""
    history = SiteHistory.from_parquet(spark, data_dir)
    return history.search_by_ids(TYPICAL_WORK_IDS, RESOURCE_IDS, page_size=5000).cells


def schedules_by_names_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated schedules for sites matching a listed work name or resource name."""
    history = SiteHistory.from_parquet(spark, data_dir)
    return history.search_by_names(TYPICAL_WORKS, WELDING_EQUIPMENT).cells


def schedules_by_names_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated schedules for sites matching both a listed trade and a listed resource."""
    history = SiteHistory.from_parquet(spark, data_dir)
    return history.search_by_names(
        TRADES, HEAVY_EQUIPMENT, Level.TYPED_LVL2, require_both=True
    ).cells


def schedules_in_object_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaginated schedules for sites matched by processed name, 100 sites per pivot."""
    history = SiteHistory.from_parquet(spark, data_dir)
    return history.search_by_names(
        TRENCH_AND_SLAB_WORKS, level=Level.PROCESSED, page_size=NO_LIMIT, batch_size=100
    ).cells


def schedule_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schedules in batches of 100 sites, paginated within each batch."""
    return SiteHistory.from_parquet(spark, data_dir).all_schedules(batch_size=100).cells


def resource_sheets_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resource rows of each site's pivot as zero-filled time series."""
    return pivot.build_resource_series(
        get_schedule_rows(*Tables.from_parquet(spark, data_dir).fact_views())
    )


def schedule_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each site's sorted pivot."""
    return pivot.build_previews(
        get_schedule_rows(*Tables.from_parquet(spark, data_dir).fact_views())
    )


def schedule_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot both fact views into one sorted table with eight key columns and a column per date."""
    return pivot.pivot_rows(
        union_views(*Tables.from_parquet(spark, data_dir).fact_views())
    )


def export_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each site's schedule cells and return the export manifest."""
    tables = Tables.from_parquet(spark, data_dir)
    return exports.export_cells(tables, create_scratch_folder(spark, "export"))


def month_sheets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each site's schedule as monthly CSV sheets and read them back."""
    output_dir = create_scratch_folder(spark, "sheets")
    exports.export_month_sheets(Tables.from_parquet(spark, data_dir), output_dir)
    return exports.read_month_sheets(spark, output_dir)


def resume_paged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial export, resume it to completion and return a summary of each page."""
    tables = Tables.from_parquet(spark, data_dir)
    output_dir = create_scratch_folder(spark, "pages")
    PagedExport(spark, output_dir).run(tables, instalments=2, stop_after=1)
    resumed_export = PagedExport(spark, output_dir)
    resumed_export.run(tables)
    return summarize_pages(resumed_export.rows.read())


def export_search_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search by trade, write one sheet per result page and read the sheets back."""
    history = SiteHistory.from_parquet(spark, data_dir)
    output_dir = create_scratch_folder(spark, "sheets")
    write_sheets(
        history.search_by_names(GROUND_TRADES, level=Level.TYPED_LVL2), output_dir
    )
    return read_sheets(spark, output_dir)


def search_refreshed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both fact views from the journal and run a search against the stored views."""
    views_dir = create_scratch_folder(spark, "views")
    Warehouse(spark, views_dir).refresh(Tables.from_parquet(spark, data_dir))
    history = SiteHistory.from_parquet(spark, data_dir, views=views_dir)
    return history.search_by_names(POURING_AND_DIGGING, page_size=NO_LIMIT).cells


def analyse_each_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the resource whose daily usage is most correlated with each work, per site and page."""
    views = Tables.from_parquet(spark, data_dir).fact_views()
    return find_most_correlated_resources(
        build_schedules(*views, page_size=DEFAULT_PAGE_SIZE)
    )
