"""A persistent index of each site day's work set, for answering pulls without scanning the views.

An entry consists of a site day, a level and the day's work set at that level. The index is
partitioned by ``shelf`` and ``shard`` and stores each entry twice: by level and set signature (a
hash) for pull lookups, and by month so that updates can find a day's previous entries. A separate
``shelf`` partition holds each distinct set with its day count, for comparing pulls with all sets.

Updates append only deltas: weight 1 inserts an entry and weight -1 retracts a stale one. Each delta
is written to the partition of its own set, so a lookup can net the weights within that partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.model import (
    BIGINT,
    DATE,
    SITE_DAY_KEYS,
    INT,
    LEVEL_COLUMNS,
    STRING_ARRAY,
    STRING,
    Level,
    schema,
)
from siteledger.operators.coverage import (
    find_covering_sets,
    join_covering_days,
    with_set_key,
)
from siteledger.operators.facts import day_sets
from siteledger.operators.pulls import (
    join_matching_pulls,
    get_pull_sets,
    create_pull_table,
)
from siteledger.plans.joins import broadcast_if_small, splittable_join
from siteledger.plans.scratch import materialize, materialize_with_count, scratch_scope
from siteledger.plans.vocabulary import collect_sorted
from siteledger.sources.store import StoredTable

_NUM_SHARDS = 32
_MONTHS, _SETS = "month", "sets"

#: Maximum number of distinct sets to push down as a filter. More would hit every partition anyway.
_LISTED_PULLS = 1000

_WORK_SET_KEY = ["name_level", "day_works"]
_ENTRY_SCHEMA = schema(
    object_id=BIGINT,
    date=DATE,
    n_rows=BIGINT,
    name_level=STRING,
    day_works=STRING_ARRAY,
)
_INDEX_SCHEMA = schema(
    _ENTRY_SCHEMA, weight=BIGINT, signature=BIGINT, shelf=STRING, shard=INT
)


class PullIndex:
    """The index stored in ``folder``. It covers all three levels and is independent of any pull."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark, folder, _INDEX_SCHEMA, ["shelf", "shard"], compact_after=32
        )

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self.table.next_number() > 0

    def build(self, work_sets: DataFrame) -> None:
        """Index the `day_sets` of a work view, overwriting any existing index."""
        with scratch_scope():
            self.table.replace(
                _to_index_rows(materialize(work_sets).withColumn("weight", F.lit(1)))
            )

    def update(self, works: DataFrame) -> None:
        """Replace the sets of each site day in ``works`` with the sets of those rows, even if empty.

        Reads only the affected month partitions, and writes nothing if no set has changed.
        """
        with scratch_scope():
            works = materialize(works.where(F.col("date").isNotNull()))
            days = works.select(*SITE_DAY_KEYS).distinct()
            months = [month for (month,) in works.select(_month()).distinct().collect()]
            month_filter = (F.col("shelf") == _MONTHS) & F.col("shard").isin(months)
            existing = (
                self.table.read()
                .where(month_filter)
                .join(days, list(SITE_DAY_KEYS), "left_semi")
            )
            retractions = existing.select(
                *_ENTRY_SCHEMA.names, (-F.col("weight")).alias("weight")
            )
            inserts = day_sets(works).withColumn("weight", F.lit(1))
            changes, n_changes = materialize_with_count(
                _sum_net_weights(retractions.unionByName(inserts))
            )
            if n_changes:
                self.table.append(_to_index_rows(changes))

    def exact_days(
        self,
        pulls: DataFrame | Sequence[Sequence[str]],
        level: Level | str = Level.GRANULARY,
    ) -> DataFrame:
        """Compute the result of `operators.pulls.exact_days` from the current index.

        ``pulls`` is either a DataFrame with a level on each row, or lists of names at ``level``.
        Signatures only prune the scan. Matches are determined by comparing the names.
        """
        if not isinstance(pulls, DataFrame):
            pulls = create_pull_table(self.table.spark, pulls, level=level)
        candidate_days = self._days_around(
            get_pull_sets(pulls).withColumnRenamed("works", "day_works")
        )
        return join_matching_pulls(candidate_days, pulls).select(
            "pull_id", *SITE_DAY_KEYS, "n_rows"
        )

    def covering_days(self, pulls: DataFrame) -> DataFrame:
        """Compute the result of `operators.coverage.covering_days` from the current index.

        The containment join runs against the partition of distinct sets. Days are then looked up
        only for the sets that cover a pull.
        """
        work_sets = materialize(with_set_key(self.set_counts()))
        covering_sets = materialize(find_covering_sets(work_sets, pulls))
        candidate_days = self._days_around(
            work_sets.join(covering_sets, "whole", "left_semi")
        )
        return join_covering_days(with_set_key(candidate_days), covering_sets)

    def set_counts(self) -> DataFrame:
        """Return the `count_day_sets` result for the indexed view without reading per-day entries."""
        set_rows = self.table.read().where(F.col("shelf") == _SETS)
        return _sum_net_weights(set_rows, _WORK_SET_KEY).withColumnRenamed(
            "weight", "n_days"
        )

    def day_sets(self) -> DataFrame:
        """Return the indexed view's `day_sets`, with the columns `work_set_partition_filter` uses."""
        return _current(self._entries())

    def _entries(self) -> DataFrame:
        return self.table.read().where(F.col("shelf").isin(list(LEVEL_COLUMNS)))

    def _days_around(self, work_sets: DataFrame) -> DataFrame:
        """Look up day sets by the signatures of ``work_sets``, aggregating only matching entries."""
        signature = _signature("day_works")
        lookup_df = work_sets.select(signature, _place("name_level", _shard(signature)))
        lookup_keys = collect_sorted(
            lookup_df.distinct().toDF("key", "place"), _LISTED_PULLS
        )
        if lookup_keys is None:
            signatures = broadcast_if_small(
                work_sets.select(signature.alias("signature")).distinct()
            )
            return _current(
                splittable_join(self._entries(), signatures, "signature", "left_semi")
            )
        return self.day_sets().where(
            _place("shelf", "shard").isin([partition for _, partition in lookup_keys])
            & F.col("signature").isin([key for key, _ in lookup_keys])
        )


def work_set_partition_filter(level: str, works: str) -> str:
    """Build a SQL predicate that prunes `PullIndex.day_sets` to the partition of one sorted set."""
    signature = f"xxhash64({works})"
    return f"shelf = {level} AND signature = {signature} AND shard = pmod({signature}, {_NUM_SHARDS})"


def _to_index_rows(entries: DataFrame) -> DataFrame:
    """Build the rows for every ``shelf`` partition, sorted so a skewed set can span many files."""
    signature = _signature("day_works")

    def build_partition_key(shelf: Column, shard: Column) -> Column:
        return F.struct(shelf.alias("shelf"), shard.alias("shard"))

    partition_keys = F.array(
        build_partition_key(F.col("name_level"), _shard(signature)),
        build_partition_key(F.lit(_MONTHS), _month()),
    )
    hashed_entries = entries.withColumns(
        {"weight": F.col("weight").cast("bigint"), "signature": signature}
    )
    set_rows = _sum_net_weights(
        hashed_entries, [*_WORK_SET_KEY, "signature"]
    ).withColumns({"shelf": F.lit(_SETS), "shard": F.lit(0)})
    index_rows = hashed_entries.select("*", F.inline(partition_keys)).unionByName(
        set_rows, allowMissingColumns=True
    )
    return index_rows.orderBy("shelf", "shard", "signature", *SITE_DAY_KEYS)


def _sum_net_weights(
    entries: DataFrame, keys: Sequence[str] = tuple(_ENTRY_SCHEMA.names)
) -> DataFrame:
    totals = entries.groupBy(*keys).agg(F.sum("weight").alias("weight"))
    return totals.where(F.col("weight") != 0)


def _current(entries: DataFrame) -> DataFrame:
    return _sum_net_weights(
        entries, [*_ENTRY_SCHEMA.names, "signature", "shelf", "shard"]
    ).drop("weight")


def _signature(names: str) -> Column:
    return F.xxhash64(names)


def _shard(signature: Column) -> Column:
    return F.pmod(signature, F.lit(_NUM_SHARDS)).cast("int")


def _month() -> Column:
    return F.year("date") * 100 + F.month("date")


def _place(shelf: str, shard: Column | str) -> Column:
    return F.concat_ws("/", shelf, shard)
