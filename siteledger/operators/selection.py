"""Find the sites whose journal reports the given works or resources."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import name_set
from siteledger.model import (
    LEVEL_COLUMNS,
    TABLE_SCHEMAS,
    AnyLevel,
    Level,
    resolve_level,
)
from siteledger.operators.catalogue import (
    RESOURCE_CATALOGUE,
    get_all_entries,
    get_catalogue_entries,
    lookup_ids_by_name,
    get_requested_names,
)
from siteledger.operators.facts import with_work_flag
from siteledger.operators.journal import get_journal_days
from siteledger.plans.joins import splittable_join
from siteledger.sources.tables import Tables

#: The join path from a report to its site, as (foreign key, referenced table) pairs.
_JOURNAL_JOIN_PATH = (
    ("id_object_day", "object_day"),
    ("id_object_schedules", "object_schedules"),
    ("id_building_object", "building_objects"),
)


def sites_by_ids(
    tables: Tables,
    work_ids: Sequence[int] = (),
    resource_ids: Sequence[int] = (),
    level: AnyLevel = Level.GRANULARY,
) -> DataFrame:
    """Return the sites that reported any of ``work_ids`` at ``level`` or any of ``resource_ids``."""
    reports = []
    if len(work_ids) > 0:
        matching_works = tables.work_info.where(
            F.col(resolve_level(level).link).isin(list(work_ids))
        )
        reports.append(_filter_work_reports(tables, matching_works))
    if len(resource_ids) > 0:
        is_requested = F.col("id_resource").isin(list(resource_ids))
        reports.append(with_work_flag(tables.resource_usage.where(is_requested), False))
    return _find_reporting_sites(tables, reports).select("object_id")


def sites_by_names(
    tables: Tables,
    works: Sequence[str] = (),
    resources: Sequence[str] = (),
    level: AnyLevel = Level.GRANULARY,
    require_both: bool = False,
) -> DataFrame:
    """Return the sites that reported any named work or resource. Unknown names are ignored.

    With ``require_both``, a site must match a work and a resource, not necessarily on the same day.
    """
    level = resolve_level(level)
    reports = []
    if len(works) > 0:
        ids = lookup_ids_by_name(get_catalogue_entries(tables, level), works).toDF(
            level.link
        )
        reports.append(
            _filter_work_reports(
                tables, tables.work_info.join(ids, level.link, "left_semi")
            )
        )
    if len(resources) > 0:
        ids = lookup_ids_by_name(tables.basic_resources, resources).toDF("id_resource")
        reports.append(
            with_work_flag(
                tables.resource_usage.join(ids, "id_resource", "left_semi"), False
            )
        )
    sites = _find_reporting_sites(tables, reports)
    if require_both:
        sites = sites.where(F.col("by_work") & F.col("by_resource"))
    return sites.select("object_id")


def search_sites(tables: Tables, searches: DataFrame) -> DataFrame:
    """Run a table of searches, with the same schema as ``pulls``, in one pass over the journal.

    Returns one row per search and matching site, with the flags ``by_work`` and ``by_resource``.
    The journal is reduced to distinct catalogue entries per site before it is joined to the
    searches, so report rows do not fan out with the number of searches.
    """
    requested_entries = get_requested_names(searches).join(
        get_all_entries(tables), ["catalogue", "name"]
    )
    matches = get_reported_entries(tables).join(requested_entries, ["catalogue", "id"])
    return _merged(_with_match_flags(matches), "pull_id", "object_id")


def get_reported_entries(tables: Tables) -> DataFrame:
    """Return the ``catalogue`` and ``id`` of every entry reported by each ``object_id``."""
    days = get_journal_days(tables)

    def get_site_items(reports: DataFrame, item_column: str) -> DataFrame:
        site_reports = reports.select(item_column, "id_object_day").join(
            days, "id_object_day"
        )
        return site_reports.select("object_id", item_column).distinct()

    level_ids = [F.col(level.link).alias(level.column) for level in Level]
    work_mapping = tables.work_info.select("id_work", *level_ids)
    work_entries = (
        splittable_join(
            get_site_items(tables.work_completeness, "id_work"), work_mapping, "id_work"
        )
        .unpivot("object_id", list(LEVEL_COLUMNS), "catalogue", "id")
        .distinct()
    )
    resource_entries = get_site_items(tables.resource_usage, "id_resource").select(
        "object_id", F.lit(RESOURCE_CATALOGUE), "id_resource"
    )
    return work_entries.union(resource_entries)


def find_sites_by_pull_works(
    tables: Tables, pulls: DataFrame, level: AnyLevel
) -> DataFrame:
    """Pair each ``pull_id`` with the sites that reported any of its works, matched at ``level``."""
    names = pulls.select("pull_id", F.explode(name_set("works")).alias("name"))
    entries = get_catalogue_entries(tables, level).join(names, "name")
    work_mapping = tables.work_info.select(
        "id_work", F.col(resolve_level(level).link).alias("id")
    )
    requested_works = (
        splittable_join(work_mapping, entries, "id")
        .select("pull_id", "id_work")
        .distinct()
    )
    reports = splittable_join(
        tables.work_completeness, requested_works, "id_work", "left_semi"
    )
    site_works = reports.join(get_journal_days(tables), "id_object_day").select(
        "object_id", "id_work"
    )
    matches = splittable_join(site_works.distinct(), requested_works, "id_work")
    return matches.select("pull_id", "object_id").distinct()


def _filter_work_reports(tables: Tables, work_info: DataFrame) -> DataFrame:
    return with_work_flag(
        tables.work_completeness.join(work_info, "id_work", "left_semi"), True
    )


def _find_reporting_sites(tables: Tables, reports: Sequence[DataFrame]) -> DataFrame:
    """Resolve work and resource reports to their sites in a single chain of joins.

    Matches are aggregated to one row per join key before each join, so a skewed day or schedule
    contributes a single row and the data is already partitioned by that key.
    """
    if not reports:
        raise ValueError("A search needs at least one work or resource")
    report_days = [df.select("id_object_day", "is_work") for df in reports]
    matches = _with_match_flags(reduce(DataFrame.union, report_days))
    for join_key, table_name in _JOURNAL_JOIN_PATH:
        parent = tables[table_name].select(*TABLE_SCHEMAS[table_name].names)
        matches = _merged(matches, join_key).join(
            parent.withColumnRenamed("id", join_key), join_key
        )
    return matches.withColumnRenamed("id_building_object", "object_id")


def _with_match_flags(matches: DataFrame) -> DataFrame:
    return matches.withColumns(
        {"by_work": F.col("is_work"), "by_resource": ~F.col("is_work")}
    )


def _merged(matches: DataFrame, *keys: str) -> DataFrame:
    flags = [F.bool_or(flag).alias(flag) for flag in ("by_work", "by_resource")]
    return matches.groupBy(*keys).agg(*flags)
