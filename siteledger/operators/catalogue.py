"""Catalogue lookups: searchable names, their ids, and mappings between naming levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import empty_array, name_set, sorted_set
from siteledger.model import AnyLevel, CustomLevel, Level
from siteledger.operators.facts import filter_by_names
from siteledger.plans.joins import splittable_join
from siteledger.sources.tables import Tables

#: The name of the resource catalogue. Each work catalogue is named after its level's column.
RESOURCE_CATALOGUE = "resource"

#: Supported classifications for listing resources.
RESOURCE_TYPES = ("granulary",)


def get_level_entries(work_levels: DataFrame, level: Level | str) -> DataFrame:
    """Return the ``id`` and ``name`` of every catalogue entry at the given level."""
    return work_levels.where(F.col("name_level") == Level(level).column).select(
        "id", "name"
    )


def get_catalogue_entries(tables: Tables, level: AnyLevel) -> DataFrame:
    """Return the ``id`` and ``name`` of every catalogue entry at a built-in or custom level."""
    if isinstance(level, CustomLevel):
        return level.catalogue.select("id", "name")
    return get_level_entries(tables.work_levels, level)


def work_names(tables: Tables, level: AnyLevel = Level.GRANULARY) -> DataFrame:
    """Return the distinct work names at a level, including unused ones."""
    return get_catalogue_entries(tables, level).select("name").distinct()


def resource_names(
    basic_resources: DataFrame, resource_type: str = "granulary"
) -> DataFrame:
    """Return the distinct resource names, including unused ones."""
    if resource_type not in RESOURCE_TYPES:
        raise ValueError(
            f"Unknown resource type {resource_type!r}; choose from {RESOURCE_TYPES}"
        )
    return basic_resources.select("name").distinct()


def lookup_ids_by_name(entries: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the ``id`` of each catalogue entry matching ``names``. Unknown names are ignored."""
    return filter_by_names(entries, names).select("id")


def get_all_entries(tables: Tables) -> DataFrame:
    """Return the ``catalogue``, ``id`` and ``name`` of every entry in all four catalogues."""
    works = tables.work_levels.select(
        F.col("name_level").alias("catalogue"), "id", "name"
    )
    return works.union(
        tables.basic_resources.select(F.lit(RESOURCE_CATALOGUE), "id", "name")
    )


def get_searchable_names(tables: Tables) -> DataFrame:
    """Return the distinct names in each catalogue."""
    return get_all_entries(tables).select("catalogue", "name").distinct()


def get_requested_names(pulls: DataFrame) -> DataFrame:
    """Return one row per pull and distinct requested name, with the name's ``catalogue``."""
    works = pulls.select(
        "pull_id",
        F.col("name_level").alias("catalogue"),
        F.explode(name_set("works")).alias("name"),
    )
    resources = pulls.select(
        "pull_id", F.lit(RESOURCE_CATALOGUE), F.explode(name_set("resources"))
    )
    return works.union(resources).withColumn(
        "is_work", F.col("catalogue") != RESOURCE_CATALOGUE
    )


def resolve_names(pulls: DataFrame, tables: Tables) -> DataFrame:
    """Resolve each name in each pull to its catalogue ``ids``; unknown names get an empty array."""
    ids = (
        get_all_entries(tables)
        .groupBy("catalogue", "name")
        .agg(sorted_set("id").alias("ids"))
    )
    return (
        get_requested_names(pulls)
        .join(ids, ["catalogue", "name"], "left")
        .select(
            "pull_id",
            "is_work",
            "name",
            F.coalesce("ids", empty_array("bigint")).alias("ids"),
        )
    )


def with_level_names(
    work_info: DataFrame, work_levels: DataFrame, levels: Sequence[Level], how: str
) -> DataFrame:
    """Add a name column for each of ``levels`` by joining on that level's foreign key."""
    for level in levels:
        entries = get_level_entries(work_levels, level).toDF(level.link, level.column)
        work_info = work_info.join(entries, level.link, how)
    return work_info


def get_classified_works(
    tables: Tables, levels: Sequence[Level] = tuple(Level), how: str = "left"
) -> DataFrame:
    """Return one row per work classification: ``id_work``, ``name``, level names and plan columns.

    A level with no catalogue entry yields a null name, or drops the row if ``how`` is "inner".
    """
    classifications = with_level_names(
        tables.work_info, tables.work_levels, levels, how
    ).select(
        "id_work",
        *[level.column for level in levels],
        "physical_volume",
        "measurement_unit",
    )
    raw_names = tables.works.select(F.col("id").alias("id_work"), "name")
    return splittable_join(classifications, raw_names, "id_work")


def name_mapping(tables: Tables) -> DataFrame:
    """Return the distinct mappings from raw work names to their names at all three levels."""
    return (
        get_classified_works(tables, how="inner")
        .select(
            F.col("name").alias("work_name"),
            "granulary_name",
            F.col("typed_lvl2_name").alias("lvl2_name"),
            "processed_name",
        )
        .distinct()
    )
