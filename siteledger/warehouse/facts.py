"""Work and resource fact views, partitioned by site and period and updated incrementally."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.arrays import constant_array
from siteledger.model import SITE_DAY_KEYS, FACT_COLUMNS, Level
from siteledger.operators.facts import (
    union_views,
    day_sets,
    filter_by_sites,
    since,
    with_work_flag,
)
from siteledger.plans.joins import broadcast_if_small
from siteledger.plans.scratch import materialize, scratch_scope
from siteledger.warehouse.layout import Layout
from siteledger.warehouse.partitions import (
    STORED_SCHEMA,
    FactPartitions,
    partition_path,
)

#: Reserved delivery numbers for the initial load and for a full journal refresh.
_ORIGINAL, _WHOLE_JOURNAL = 0, -1

_VIEW_DAY_KEY = ["is_work", *SITE_DAY_KEYS]


class SiteFacts:
    """The fact views stored in ``folder``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.partitions = FactPartitions(spark, folder)

    def exists(self) -> bool:
        """Return whether the views have been built."""
        return self.partitions.exists()

    def build(
        self, works: DataFrame, resources: DataFrame, layout: Layout | None = None
    ) -> None:
        """Write both views, overwriting existing ones. The default layout is sized to the data."""
        df = union_views(works, resources).withColumn("delivery", F.lit(_ORIGINAL))
        layout = layout or Layout.fitting(df)
        self.partitions.write(layout.placed(df), layout, full=True)

    def views(self, start: datetime.date | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the work view and the resource view.

        A downstream filter on one ``object_id`` or ``date`` prunes the scan to that shard or period.
        Here and in `views_of` and `views_around`, passing ``start`` keeps only rows dated on or
        after it and prunes earlier periods.
        """
        df = self._rows().where(self.partitions.layout().is_in_place())
        return _split_into_views(self._since(df, start))

    def views_of(
        self, object_ids: Sequence[int], start: datetime.date | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the views for the given sites, scanning only their buckets."""
        return _split_into_views(self._since(self._rows_of(object_ids), start))

    def views_around(
        self, sites: DataFrame, start: datetime.date | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the views pruned to the shards containing the ``object_id`` values in ``sites``.

        Dynamic partition pruning skips the other shards without collecting ids to the driver. The
        result includes other sites in the same shards, which the caller's join must filter out.
        """
        layout = self.partitions.layout()
        # The shard count bounds the broadcast size. Dynamic pruning requires a filter on this side.
        shards = F.broadcast(
            _get_site_shards(sites, layout).where(F.col("shard") < layout.shards)
        )
        return _split_into_views(
            self._since(self._rows(), start).join(shards, "shard", "left_semi")
        )

    def views_around_days(
        self, days: DataFrame, later_resources: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the views pruned to the partitions of each ``object_id`` and ``date`` in ``days``.

        This avoids scanning a large site's full history for just a few days. With ``later_resources``,
        the resource view covers every period from each shard's earliest matching one onward.
        """
        day_partitions = self.partitions.layout().placed(days.select(*SITE_DAY_KEYS))
        if not later_resources:
            return _split_into_views(
                self._rows_in(
                    _collect_partition_paths(
                        union_views(day_partitions, day_partitions)
                    )
                )
            )
        works, _ = _split_into_views(
            self._rows_in(
                _collect_partition_paths(with_work_flag(day_partitions, True))
            )
        )
        _, resources = _split_into_views(
            self._rows().where(_partition_pruning_filter(day_partitions))
        )
        return works, resources

    def day_sets(self, levels: Sequence[Level] = tuple(Level)) -> DataFrame:
        """Return the `day_sets` of the work view.

        Bucketed sites are aggregated without a shuffle. Only the large sites, which are too big for
        a single task, shuffle their partial aggregates.
        """
        bucketed_df, large_df = (
            table.where("is_work") for table in self.partitions.tables()
        )
        return day_sets(bucketed_df, levels).union(day_sets(large_df, levels))

    def rows_on(self, days: DataFrame) -> DataFrame:
        """Return rows for each ``is_work``, ``object_id`` and ``date``, scanning only their partitions."""
        partition_paths = _collect_partition_paths(
            self.partitions.layout().placed(days)
        )
        return (
            self._marked(partition_paths, days)
            .where("listed")
            .select("is_work", *FACT_COLUMNS)
        )

    def deliver(self, updates: DataFrame, delivery_number: int) -> DataFrame:
        """Merge one delivery: a numbered journal increment, given as view rows with ``is_work``.

        The first delivery for a site day replaces its initially loaded rows in that view, and later
        deliveries append to it. Rows with a null date are ignored. Deliveries are idempotent, safe
        to retry and can be applied in any order.

        Returns ``removed_rows`` and ``added_rows`` for each delivered view and day, along with
        ``n_rows`` and ``total`` read back after the merge.
        """
        if delivery_number <= _ORIGINAL:
            raise ValueError("Deliveries are numbered from 1")
        return self._merge(
            updates, delivery_number, F.col("delivery").isin(_ORIGINAL, delivery_number)
        )

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Merge the full journal like `deliver`, but replace all existing rows for its days."""
        return self._merge(updates, _WHOLE_JOURNAL, F.lit(True))

    def rebalance(self) -> tuple[int, ...]:
        """Move each site that has become large to a dedicated shard, and return their ids.

        Row counts are computed from the id column alone. Only the partitions containing those sites
        are rewritten. They are committed atomically with the new layout, so interruption is safe.
        """
        layout = self.partitions.layout()
        new_layout = layout.with_large_sites_of(self._rows())
        if new_large_sites := new_layout.large_sites[len(layout.large_sites) :]:
            source_partitions = _collect_partition_paths(self._rows_of(new_large_sites))
            resharded = new_layout.placed(self._rows_in(source_partitions))
            self.partitions.write(
                resharded, new_layout, full=False, vacated=source_partitions
            )
        return new_large_sites

    def rearrange(self, layout: Layout | None = None) -> None:
        """Rewrite views that have outgrown their buckets. The default layout is resized to the data.

        Unlike a new `build`, this preserves each row's delivery number.
        """
        layout = layout or Layout.fitting(self._rows())
        self.partitions.write(layout.placed(self._rows()), layout, full=True)

    def _merge(
        self, updates: DataFrame, delivery_number: int, is_replaceable: Column
    ) -> DataFrame:
        """Rewrite the partitions of days whose incoming rows differ from the rows they replace."""
        layout = self.partitions.layout()
        dated_updates = updates.where(F.col("date").isNotNull()).withColumn(
            "delivery", F.lit(delivery_number)
        )
        with scratch_scope() as keep:
            updates = materialize(
                layout.placed(dated_updates).select(*STORED_SCHEMA.names)
            )
            existing = (
                self._marked(_collect_partition_paths(updates), updates)
                .where("listed")
                .drop("listed")
            )
            day_diffs = materialize(
                _diff_rows_by_day(existing.where(is_replaceable), updates)
            )
            changed_days = day_diffs.where("changed").select(*_VIEW_DAY_KEY)
            if affected_partitions := _collect_partition_paths(
                layout.placed(changed_days)
            ):
                retained = self._marked(affected_partitions, changed_days).where(
                    ~F.col("listed") | ~is_replaceable
                )
                # Few days are redelivered unchanged, so broadcast them to avoid shuffling the updates.
                unchanged_days = broadcast_if_small(
                    day_diffs.where(~F.col("changed")).select(*_VIEW_DAY_KEY)
                )
                inserts = updates.dropna(subset=_VIEW_DAY_KEY).join(
                    unchanged_days, _VIEW_DAY_KEY, "left_anti"
                )
                merged = retained.drop("listed").unionByName(inserts)
                self.partitions.write(merged, layout, full=False)
            grouped = self.rows_on(day_diffs).groupBy(*_VIEW_DAY_KEY)
            post_merge_totals = grouped.agg(
                F.count("*").alias("n_rows"), F.sum("fraction").alias("total")
            )
            return keep(
                day_diffs.drop("changed").join(post_merge_totals, _VIEW_DAY_KEY)
            )

    def _rows(self) -> DataFrame:
        bucketed_df, large_df = self.partitions.tables()
        return bucketed_df.union(large_df)

    def _rows_of(self, object_ids: Sequence[int]) -> DataFrame:
        site_id = F.explode(F.array(*map(F.lit, object_ids)).cast("array<bigint>"))
        sites = self.partitions.spark.range(1).select(site_id.alias("object_id"))
        shards = [
            shard
            for (shard,) in _get_site_shards(sites, self.partitions.layout()).collect()
        ]
        return filter_by_sites(
            self._rows().where(F.col("shard").isin(shards)), object_ids
        )

    def _rows_in(self, partitions: Sequence[str]) -> DataFrame:
        return self._rows().where(partition_path().isin(partitions))

    def _marked(self, partitions: Sequence[str], days: DataFrame) -> DataFrame:
        """Read ``partitions``, adding a ``listed`` flag for rows whose view and day are in ``days``.

        For bucketed sites, the days (bounded by the calendar) are shuffled to the site's bucket.
        There are few large sites, so their days can be broadcast to avoid shuffling stored rows.
        """
        layout = self.partitions.layout()
        partition_filter = partition_path().isin(partitions)
        bucketed_df, large_df = (
            table.where(partition_filter) for table in self.partitions.tables()
        )
        day_key = 2 * F.unix_date("date").cast("bigint") + F.col("is_work").cast("int")
        is_large = layout.shard_of(F.col("object_id")) < 0
        by_site, by_day = (
            days.where(condition)
            .groupBy(*keys)
            .agg(F.collect_set(day_key).alias("days"))
            for condition, keys in (
                (~is_large, ["object_id"]),
                (is_large, _VIEW_DAY_KEY),
            )
        )
        # Match the bucket count, or Spark may shuffle the bucketed side of the join instead.
        by_site = by_site.repartition(layout.buckets, "object_id")
        joined = bucketed_df.join(
            by_site.hint("shuffle_hash"), "object_id", "left"
        ).unionByName(large_df.join(broadcast_if_small(by_day), _VIEW_DAY_KEY, "left"))
        is_listed = F.coalesce(F.array_contains("days", day_key), F.lit(False))
        return joined.withColumn("listed", is_listed).drop("days")

    def _since(self, df: DataFrame, start: datetime.date | None) -> DataFrame:
        if start is None:
            return df
        first_period = self.partitions.layout().period_of(F.lit(start))
        return since(df.where(F.col("period") >= first_period), start)


def _split_into_views(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_work = F.col("is_work")
    return df.where(is_work).select(*FACT_COLUMNS), df.where(~is_work).select(
        *FACT_COLUMNS
    )


def _get_site_shards(sites: DataFrame, layout: Layout) -> DataFrame:
    return sites.select(layout.shard_of(F.col("object_id")).alias("shard")).distinct()


def _collect_partition_paths(df: DataFrame) -> list[str]:
    """Collect distinct partition paths. Shard and period counts bound the result, not row count."""
    return [path for (path,) in df.select(partition_path()).distinct().collect()]


def _partition_pruning_filter(df: DataFrame) -> Column:
    """Build a predicate that selects each shard in ``df`` from its earliest period in ``df`` onward."""
    period = F.unix_date("period")
    min_periods = dict(df.groupBy("shard").agg(F.min(period)).collect())
    shards, periods = (
        constant_array(values, "int") for values in (min_periods, min_periods.values())
    )
    return period >= F.try_element_at(
        F.map_from_arrays(shards, periods), F.col("shard")
    )


def _diff_rows_by_day(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Count removed and added rows per updated day. Identical rows cancel out in a signed hash sum."""
    hash_columns = [*FACT_COLUMNS, "delivery"]
    signed_hash = F.xxhash64(*hash_columns, *map(F.isnull, hash_columns)).cast(
        "decimal(20)"
    ) * F.col("sign")
    return (
        existing.withColumn("sign", F.lit(-1))
        .unionByName(updates.withColumn("sign", F.lit(1)))
        .groupBy(*_VIEW_DAY_KEY)
        .agg(
            F.count_if(F.col("sign") < 0).alias("removed_rows"),
            F.count_if(F.col("sign") > 0).alias("added_rows"),
            (F.sum(signed_hash) != 0).alias("changed"),
        )
        .where(F.col("added_rows") > 0)
    )
