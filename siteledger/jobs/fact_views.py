"""Build the fact views from the journal and incrementally refresh their stored copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.model import SITE_DAY_KEYS, FACT_COLUMNS, FACT_VIEWS, TAGGED_FACT_SCHEMA
from siteledger.operators.facts import union_views
from siteledger.operators.journal import build_journal_facts
from siteledger.sources.publishing import publish, publish_table
from siteledger.sources.store import KeyedTable
from siteledger.sources.tables import Tables

_SITE_KEYS = ["is_work", "object_id"]


def store_facts(facts: DataFrame, folder: str) -> DataFrame:
    """Publish ``facts`` as the table in ``folder`` and read it back.

    Files are range-partitioned by site and date, so site lookups skip unrelated files and large
    sites span multiple files. `Warehouse` stores bucketed views for searches and deliveries.
    """
    return publish_table(_sort_for_write(facts), folder)


def store_views(works: DataFrame, resources: DataFrame, folder: str) -> None:
    """Publish both views to ``folder``, for `Tables.with_views_in` or any Parquet reader."""

    def write(path: str) -> None:
        for name, facts in zip(FACT_VIEWS, (works, resources)):
            _sort_for_write(facts).write.parquet(f"{path}/{name}.parquet")

    publish(works.sparkSession, folder, write)


class StoredViews:
    """Materialized copies of both fact views in ``folder``, updated by upserting the journal.

    A refresh writes only the journal rows, to both views atomically. Its cost scales with the
    journal rather than the full history, and an interrupted refresh leaves the views unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            folder,
            TAGGED_FACT_SCHEMA,
            key=["is_work", *SITE_DAY_KEYS],
            unique=False,
        )

    def copy_from(self, tables: Tables) -> None:
        """Overwrite the stored views with those in ``tables``."""
        self.table.replace(union_views(*tables.fact_views()))

    def refresh(self, tables: Tables) -> DataFrame:
        """Upsert the journal, replacing all existing rows with the same view, site and date.

        Returns the kept, removed and added row counts and the new totals for each view and site.
        """
        existing_df = self.table.read()
        self.table.upsert(build_journal_facts(tables).where(F.col("date").isNotNull()))
        changes = _summarise_changes(existing_df, self.table.read_last_write())
        return changes.join(_compute_site_totals(self.table.read()), _SITE_KEYS)

    def views(self) -> tuple[DataFrame, DataFrame]:
        """Return the current work and resource views."""
        df = self.table.read()
        return tuple(
            df.where(F.col("is_work") == flag).drop("is_work") for flag in (True, False)
        )


def _sort_for_write(facts: DataFrame) -> DataFrame:
    return facts.select(*FACT_COLUMNS).orderBy(*SITE_DAY_KEYS)


def _summarise_changes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    def tag_rows(df: DataFrame, is_fresh: bool) -> DataFrame:
        return df.select(*_SITE_KEYS, "date", F.lit(is_fresh).alias("is_fresh"))

    daily_counts = (
        tag_rows(existing_df, False)
        .union(tag_rows(updates_df, True))
        .groupBy(*_SITE_KEYS, "date")
        .agg(
            F.count_if(~F.col("is_fresh")).alias("n_old"),
            F.count_if("is_fresh").alias("n_fresh"),
        )
    )
    has_updates = F.col("n_fresh") > 0
    return daily_counts.groupBy(*_SITE_KEYS).agg(
        F.sum(F.when(has_updates, 0).otherwise(F.col("n_old"))).alias("kept_rows"),
        F.sum(F.when(has_updates, F.col("n_old")).otherwise(0)).alias("removed_rows"),
        F.sum("n_fresh").alias("added_rows"),
    )


def _compute_site_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*_SITE_KEYS).agg(
        F.count_distinct("date").alias("n_days"), F.sum("fraction").alias("total")
    )
