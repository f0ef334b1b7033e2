"""Streaming jobs that incrementally maintain each site's schedule and continuous work spells."""

from functools import cached_property

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.streaming import StreamingQuery

from siteledger.model import (
    BIGINT,
    CELL_SCHEMA,
    DATE,
    SITE_DAY_KEYS,
    DOUBLE,
    INT,
    PIVOT_KEYS,
    schema,
)
from siteledger.operators.facts import (
    union_views,
    filter_complete_rows,
    reorder_for_compression,
    since,
)
from siteledger.operators.schedules import get_schedule_rows
from siteledger.plans.joins import splittable_join
from siteledger.sources.store import KeyedTable
from siteledger.streaming.job import (
    StreamJob,
    repartition_by_site_bucket,
    prune_to_batch_buckets,
)


class LiveSchedules(StreamJob):
    """Maintains the schedule cells of all sites. Each micro-batch writes only the affected cells.

    Partial sums and counts can be merged in any order, so a batch never reads stored data and the
    query is stateless, regardless of history length or late-arriving rows.

    Resource cells outside their site's work date range are stored too, and filtered out on read.
    They therefore appear as soon as a late work row extends the range.
    """

    _KEY = ("object_id", *PIVOT_KEYS, "date")

    @cached_property
    def cells(self) -> KeyedTable:
        """The ``total`` and ``n_amounts`` per cell. Incomplete cells are retained for their dates."""
        key_schema = StructType([CELL_SCHEMA[name] for name in self._KEY])
        table_schema = schema(key_schema, total=DOUBLE, n_amounts=BIGINT)
        return KeyedTable(
            self.spark,
            f"{self.folder}/sums",
            table_schema,
            key=self._KEY,
            combine=F.sum,
        )

    def start(self, works: DataFrame, resources: DataFrame) -> StreamingQuery:
        """Start consuming the work and resource streams."""
        return self._start(
            since(union_views(works, filter_complete_rows(resources))),
            "append",
            self._store,
        )

    def result(self) -> DataFrame:
        """Return the cells of every site, equivalent to a batch query over the rows seen so far."""
        # The range filter only needs dates, so apply it before merging the partial sums.
        partial_sums = self.cells.read_writes()
        is_work = F.col("is_work")
        in_range = get_schedule_rows(
            partial_sums.where(is_work), partial_sums.where(~is_work)
        )
        mean = F.try_divide(F.sum("total"), F.sum("n_amounts")).alias("fraction")
        return filter_complete_rows(self._by_cell(in_range).agg(mean)).select(
            *CELL_SCHEMA.names
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> bool:
        partial_sums = self._by_cell(batch_df).agg(
            F.sum("fraction").alias("total"), F.count("fraction").alias("n_amounts")
        )
        # Sorting keeps a schedule line's cells adjacent, improving compression on write and merge.
        return self.cells.append(
            partial_sums.sortWithinPartitions(*self._KEY), batch_id
        )

    def _by_cell(self, df: DataFrame) -> GroupedData:
        return (
            reorder_for_compression(df)
            .repartition("object_id", "name")
            .groupBy(*self._KEY)
        )


class WorkSpells(StreamJob):
    """Sessionizes each site's work dates into continuous spells, so stoppages show up as gaps.

    A late row can bridge two spells, so each batch is aggregated to site days and merged with the
    stored spells of its sites. Each spell stores its dates, at most one entry per calendar day.
    """

    #: Maximum number of days between consecutive productive dates in the same spell.
    MAX_STEP_DAYS = 3

    @cached_property
    def spells(self) -> KeyedTable:
        """The spells of every site, each with its ``dates``."""
        table_schema = schema(
            object_id=BIGINT, dates=ArrayType(DATE), n_rows=BIGINT, bucket=INT
        )
        folder = f"{self.folder}/spells"
        key_columns = ["bucket", "object_id"]
        return KeyedTable(
            self.spark, folder, table_schema, ["bucket"], key=key_columns, unique=False
        )

    def start(self, works: DataFrame) -> StreamingQuery:
        """Start consuming the work stream."""
        productive = since(works).where(F.col("fraction") > 0)
        return self._start(productive.select(*SITE_DAY_KEYS), "append", self._store)

    def result(self) -> DataFrame:
        """Return the first date, last date, day count and row count of each spell."""
        return self.spells.read().select(
            "object_id",
            F.array_min("dates").alias("first_date"),
            F.array_max("dates").alias("last_date"),
            F.size("dates").cast("bigint").alias("n_days"),
            "n_rows",
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> bool:
        sites = batch_df.select("object_id").distinct()
        pruned_spells = prune_to_batch_buckets(self.spells.read(), batch_df)
        existing_days = (
            splittable_join(pruned_spells, sites, "object_id", "left_semi")
            .select("*", F.posexplode("dates").alias("place", "date"))
            .select(
                *SITE_DAY_KEYS,
                F.when(F.col("place") == 0, F.col("n_rows"))
                .otherwise(0)
                .alias("n_rows"),
            )
        )
        days = (
            existing_days.union(batch_df.select(*SITE_DAY_KEYS, F.lit(1)))
            .groupBy(*SITE_DAY_KEYS)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        site_window = Window.partitionBy("object_id").orderBy("date")
        spells = (
            days.withColumn("step", F.datediff("date", F.lag("date").over(site_window)))
            .withColumn(
                "spell",
                F.count_if(F.col("step") > self.MAX_STEP_DAYS).over(site_window),
            )
            .groupBy("object_id", "spell")
            .agg(F.collect_list("date").alias("dates"), F.sum("n_rows").alias("n_rows"))
        )
        return self.spells.upsert(repartition_by_site_bucket(spells), batch_id)
