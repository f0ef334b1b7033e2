"""Streaming jobs that continuously evaluate standing pulls and site searches."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from siteledger.functions.arrays import empty_array, sorted_set
from siteledger.model import BIGINT, DATE, SITE_DAY_KEYS, INT, LEVEL_COLUMNS, schema
from siteledger.operators.catalogue import RESOURCE_CATALOGUE, get_requested_names
from siteledger.operators.facts import since
from siteledger.operators.pulls import get_pull_sets
from siteledger.plans.joins import broadcast_if_small
from siteledger.sources.store import KeyedTable, StoredTable
from siteledger.streaming.job import (
    StreamJob,
    repartition_by_site_bucket,
    prune_to_batch_buckets,
)


class StandingPulls(StreamJob):
    """Maintains the site days that exactly match each pull in a static table.

    The state for a site day is its set of names at each level. When a batch updates a site day,
    its full list of matching pulls is upserted, which adds new matches and retracts stale ones.
    """

    @cached_property
    def matches(self) -> KeyedTable:
        """The table of matching ``pull_ids`` for each site day."""
        table_schema = schema(object_id=BIGINT, date=DATE, pull_ids=ArrayType(BIGINT))
        return KeyedTable(
            self.spark, f"{self.folder}/matches", table_schema, key=SITE_DAY_KEYS
        )

    def start(self, works_df: DataFrame, pulls_df: DataFrame) -> StreamingQuery:
        """Start matching a stream of work rows. Changing ``pulls_df`` requires a new job folder."""
        pulls_by_set_df = broadcast_if_small(
            get_pull_sets(pulls_df)
            .where(F.size("works") > 0)
            .groupBy("name_level", "works")
            .agg(F.collect_list("pull_id").alias("ids"))
        )
        site_days_df = (
            works_df.where(F.col("date").isNotNull())
            .groupBy(*SITE_DAY_KEYS)
            .agg(*[sorted_set(column).alias(column) for column in LEVEL_COLUMNS])
            .withColumn("pull_ids", empty_array("bigint"))
        )
        for column in LEVEL_COLUMNS:
            level_pulls_df = pulls_by_set_df.where(F.col("name_level") == column)
            site_days_df = (
                site_days_df.join(
                    level_pulls_df.select(F.col("works").alias(column), "ids"),
                    column,
                    "left",
                )
                .withColumn(
                    "pull_ids", F.coalesce(F.concat("pull_ids", "ids"), "pull_ids")
                )
                .drop("ids")
            )
        return self._start(
            site_days_df.select(*SITE_DAY_KEYS, "pull_ids"),
            "update",
            self.matches.upsert,
        )

    def result(self) -> DataFrame:
        """Return one row per pull and exactly matching site day."""
        return self.matches.read().select(
            F.explode("pull_ids").alias("pull_id"), *SITE_DAY_KEYS
        )


class StandingSearches(StreamJob):
    """Emits a notification once a site has used both a work and a resource listed in a search."""

    _KEY = ["pull_id", "object_id"]
    _FIND = schema(
        pull_id=BIGINT, object_id=BIGINT, first_work_date=DATE, first_resource_date=DATE
    )

    @cached_property
    def finds(self) -> KeyedTable:
        """The table of matching sites, with the earliest work and resource dates seen so far."""
        return KeyedTable(self.spark, f"{self.folder}/finds", self._FIND, key=self._KEY)

    @cached_property
    def notices(self) -> StoredTable:
        """The table of notifications, one per search and site, with dates as of the first match."""
        table_schema = schema(self._FIND, bucket=INT)
        return StoredTable(
            self.spark,
            f"{self.folder}/notices",
            table_schema,
            ["bucket"],
            compact_after=32,
        )

    def start(
        self, works_df: DataFrame, resources_df: DataFrame, searches_df: DataFrame
    ) -> StreamingQuery:
        """Start matching work and resource streams. ``searches_df`` has the ``pulls`` schema."""
        used_names_df = works_df.unpivot(
            list(SITE_DAY_KEYS), list(LEVEL_COLUMNS), "catalogue", "name"
        ).union(resources_df.select(*SITE_DAY_KEYS, F.lit(RESOURCE_CATALOGUE), "name"))
        is_work, date = F.col("is_work"), F.col("date")
        first_dates_df = (
            since(used_names_df)
            .join(
                broadcast_if_small(get_requested_names(searches_df)),
                ["catalogue", "name"],
            )
            .groupBy(*self._KEY)
            .agg(
                F.min(F.when(is_work, date)).alias("first_work_date"),
                F.min(F.when(~is_work, date)).alias("first_resource_date"),
            )
        )
        return self._start(first_dates_df.dropna(), "update", self._store)

    def result(self) -> DataFrame:
        """Return one row per search and matching site."""
        return self.finds.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> bool:
        was_written = self.finds.upsert(batch_df, batch_id)
        matches_df = self.finds.read_last_write()
        notified_df = prune_to_batch_buckets(self.notices.read(), matches_df)
        self.notices.append(
            repartition_by_site_bucket(
                matches_df.join(notified_df, self._KEY, "left_anti")
            ),
            batch_id,
        )
        return was_written
