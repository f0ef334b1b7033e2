"""Intermediate steps of the search-to-pivot pipeline, exposed as standalone queries.

Use them to inspect results such as matching sites or page boundaries without the cost of
fetching the schedules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.model import DEFAULT_PAGE_SIZE, FACT_COLUMNS, Level
from siteledger.operators import (
    batching,
    coverage,
    pulls,
    schedules,
    selection,
    validation,
)
from siteledger.operators.facts import since, with_work_flag
from siteledger.queries import schedules as standard
from siteledger.queries.pulls import materialize_exact_days
from siteledger.sources.tables import Tables


def objects_by_work_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with journal reports matching a listed typical work name."""
    return selection.sites_by_names(
        Tables.from_parquet(spark, data_dir), standard.TYPICAL_WORKS
    )


def objects_by_work_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with journal reports matching a listed typical work id."""
    return selection.sites_by_ids(
        Tables.from_parquet(spark, data_dir), standard.TYPICAL_WORK_IDS
    )


def objects_by_resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with journal reports matching a listed resource id."""
    tables = Tables.from_parquet(spark, data_dir)
    return selection.sites_by_ids(tables, resource_ids=standard.RESOURCE_IDS)


def objects_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites matching a listed work name or resource name."""
    tables = Tables.from_parquet(spark, data_dir)
    return selection.sites_by_names(
        tables, standard.TYPICAL_WORKS, standard.WELDING_EQUIPMENT
    )


def objects_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites matching both a listed trade and a listed resource."""
    tables = Tables.from_parquet(spark, data_dir)
    return selection.sites_by_names(
        tables,
        standard.TRADES,
        standard.HEAVY_EQUIPMENT,
        Level.TYPED_LVL2,
        require_both=True,
    )


def object_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all registered sites to batches of 100."""
    sites = (
        Tables.from_parquet(spark, data_dir)
        .building_objects.select("id")
        .toDF("object_id")
    )
    return batching.batch_sites(sites, 100)


def scan_work_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work fact rows used to build schedules."""
    return with_work_flag(_read_work_history(spark, data_dir), True)


def work_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last work date for each site."""
    return batching.get_work_date_ranges(_read_work_history(spark, data_dir))


def date_aligned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of each schedule page for each site."""
    return batching.paginate_by_date(
        _read_work_history(spark, data_dir), DEFAULT_PAGE_SIZE
    )


def limit_work_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's earliest work rows, limited to the default page size."""
    return batching.get_earliest_work_rows(
        _read_work_history(spark, data_dir), DEFAULT_PAGE_SIZE
    )


def trim_last_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's work rows, excluding its latest date, which may still be incomplete."""
    return batching.drop_last_date(_read_work_history(spark, data_dir))


def schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's work and resource schedule rows in long format, including duplicates."""
    rows = schedules.get_schedule_rows(
        *Tables.from_parquet(spark, data_dir).fact_views()
    )
    return rows.select("is_work", *FACT_COLUMNS)


def resources_in_work_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resource rows dated between their site's first and last work date."""
    return schedule_rows(spark, data_dir).where(~F.col("is_work"))


def schedule_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each site's unpaginated schedule."""
    return schedules.build_schedules(
        *Tables.from_parquet(spark, data_dir).fact_views()
    ).cells


def days_with_other_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site days with any work other than the cable trench and floor slab works."""
    works = Tables.from_parquet(spark, data_dir).works_names_mv
    return coverage.find_days_with_other_works(
        works, standard.TRENCH_AND_SLAB_WORKS, Level.PROCESSED
    )


def pull_work_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct work rows on each pull's exact-match days."""
    tables = Tables.from_parquet(spark, data_dir)
    return pulls.get_rows_on_days(tables.works_names_mv, materialize_exact_days(tables))


def pull_resource_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's distinct requested resource rows, from a site's first exact-match day on."""
    tables = Tables.from_parquet(spark, data_dir)
    exact_days = materialize_exact_days(tables)
    return pulls.get_resources_from_first_day(
        tables.resource_names_mv, tables.pulls, exact_days
    )


def pull_work_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total for each requested work, per pull and exact-match day."""
    tables = Tables.from_parquet(spark, data_dir)
    return validation.compute_work_totals(
        *tables.fact_views(), tables.pulls, materialize_exact_days(tables)
    )


def dates_all_works_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work totals for exact-match days where every work in the pull has a non-zero total."""
    tables = Tables.from_parquet(spark, data_dir)
    exact_days = materialize_exact_days(tables)
    return validation.compute_non_zero_totals(
        *tables.fact_views(), tables.pulls, exact_days
    )


def _read_work_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return since(Tables.from_parquet(spark, data_dir).works_names_mv)
