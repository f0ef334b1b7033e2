"""Data quality checks for the journal: referential integrity and drift from the stored view."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.model import BIGINT, SITE_DAY_KEYS, STRING, Level, schema
from siteledger.operators.catalogue import get_level_entries
from siteledger.plans.joins import splittable_join
from siteledger.plans.scratch import materialize
from siteledger.sources.store import StoredTable
from siteledger.sources.tables import Tables

#: Totals that differ by more than this absolute tolerance are reported as changed.
DRIFT_TOLERANCE = 1e-6

_VIOLATION_SCHEMA = schema(link=STRING, reason=STRING, missing_id=BIGINT, record=STRING)
_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class ForeignKey(NamedTuple):
    """A column that references ``target.id``, restricted to one ``level`` for catalogue targets."""

    table: str
    column: str
    target: str
    level: Level | None = None

    @property
    def name(self) -> str:
        """The ``table.column`` name that identifies this foreign key in reports."""
        return f"{self.table}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("work_completeness", "id_work", "works"),
    ForeignKey("work_completeness", "id_object_day", "object_day"),
    ForeignKey("resource_usage", "id_resource", "basic_resources"),
    ForeignKey("resource_usage", "id_object_day", "object_day"),
    ForeignKey("object_day", "id_object_schedules", "object_schedules"),
    ForeignKey("object_schedules", "id_building_object", "building_objects"),
    ForeignKey("work_info", "id_work", "works"),
    *[ForeignKey("work_info", level.link, "work_levels", level) for level in Level],
)


def get_quarantine_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of invalid rows, each a JSON ``record`` with its ``link`` and ``reason``."""
    return StoredTable(spark, folder, _VIOLATION_SCHEMA)


def check_foreign_keys(tables: Tables, quarantine_folder: str) -> DataFrame:
    """Quarantine rows with a "null" or "dangling" foreign key and count the violations per key."""
    quarantine = get_quarantine_table(tables.spark, quarantine_folder)
    quarantine.replace(
        reduce(DataFrame.union, [_find_violations(tables, fk) for fk in FOREIGN_KEYS])
    )
    violation_counts = (
        quarantine.read()
        .groupBy("link")
        .agg(
            F.count_if(F.col("missing_id").isNull()).alias("n_null"),
            F.count("missing_id").alias("n_dangling"),
            F.count_distinct("missing_id").alias("n_missing_ids"),
        )
    )
    return _count_source_rows(tables).join(violation_counts, "link", "left").fillna(0)


def detect_drift(view: DataFrame, journal: DataFrame) -> DataFrame:
    """Compare totals per work name for the site days present in both sets of view rows.

    Returns one row for each total that the journal "added", "removed" or "changed".
    """
    view, journal = (df.dropna(subset=["date", "name"]) for df in (view, journal))
    journal_totals = materialize(_sum_daily_totals(journal, "journal_total"))
    matched_view = splittable_join(
        view,
        journal_totals.select(*SITE_DAY_KEYS).distinct(),
        SITE_DAY_KEYS,
        "left_semi",
    )
    view_totals = _sum_daily_totals(matched_view, "view_total")
    matched_journal_totals = splittable_join(
        journal_totals,
        matched_view.select(*SITE_DAY_KEYS).distinct(),
        SITE_DAY_KEYS,
        "left_semi",
    )
    view_total = F.col("view_total")
    journal_total = F.col("journal_total")
    change_type = (
        F.when(view_total.isNull(), "added")
        .when(journal_total.isNull(), "removed")
        .when(F.abs(journal_total - view_total) > DRIFT_TOLERANCE, "changed")
    )
    return (
        view_totals.join(matched_journal_totals, [*SITE_DAY_KEYS, "name"], "full")
        .select(
            *SITE_DAY_KEYS,
            "name",
            change_type.alias("change"),
            view_total,
            journal_total,
        )
        .where(F.col("change").isNotNull())
    )


def _sum_daily_totals(df: DataFrame, output_column: str) -> DataFrame:
    return df.groupBy(*SITE_DAY_KEYS, "name").agg(
        F.sum(F.coalesce("fraction", F.lit(0.0))).alias(output_column)
    )


def _find_violations(tables: Tables, fk: ForeignKey) -> DataFrame:
    source = tables[fk.table]
    target = tables[fk.target]
    if fk.level is not None:
        target = get_level_entries(target, fk.level)
    fk_value = F.col(fk.column)
    target_ids = target.select("id").toDF(fk.column)
    return source.join(target_ids, fk.column, "left_anti").select(
        F.lit(fk.name).alias("link"),
        F.when(fk_value.isNull(), "null").otherwise("dangling").alias("reason"),
        fk_value.alias("missing_id"),
        F.to_json(F.struct(*source.columns), _RECORD_JSON_OPTIONS).alias("record"),
    )


def _count_source_rows(tables: Tables) -> DataFrame:
    def count_rows(table: str) -> DataFrame:
        fk_names = F.lit([fk.name for fk in FOREIGN_KEYS if fk.table == table])
        row_count = tables[table].agg(F.count("*").alias("n_rows"))
        return row_count.select(F.explode(fk_names).alias("link"), "n_rows")

    return reduce(
        DataFrame.union, map(count_rows, dict.fromkeys(fk.table for fk in FOREIGN_KEYS))
    )
