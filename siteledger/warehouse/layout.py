"""Physical layout of the fact views: assigns each row to a shard, a period and a bucket."""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import constant_array
from siteledger.plans.scratch import materialize_with_metrics, scratch_scope

#: The partition columns, in directory nesting order.
PARTITION_COLUMNS = ("is_work", "period", "shard")

_MIN_BUCKETS = 128
_MAX_BUCKETS = 1 << 16
_MAX_SHARDS = 1024
_ROWS_PER_BUCKET = 20_000_000

#: A site is large if its row count exceeds both this many average buckets and an absolute minimum.
_LARGE_BUCKETS, _LARGE_ROWS = 4, 1000

#: Below this row count, monthly partitioning would produce inefficiently small files.
_MONTHLY_PARTITION_THRESHOLD = 20_000_000


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme that hashes sites into ``buckets`` and truncates dates to a ``period``.

    A *shard* is a partition directory of whole buckets, which Spark can prune at runtime. Each of
    the ``large_sites`` gets a dedicated shard with a negative number, so queries for small sites
    never scan it.
    """

    buckets: int = _MIN_BUCKETS
    period: str = "month"
    large_sites: tuple[int, ...] = ()

    def __post_init__(self):
        if self.buckets < 1 or self.buckets.bit_count() != 1:
            raise ValueError("The number of buckets must be a power of two")
        if self.period not in ("week", "month", "quarter", "year"):
            raise ValueError("A period is a week, a month, a quarter or a year")

    @classmethod
    def fitting(cls, df: DataFrame) -> Self:
        """Create a layout sized for ``df``. It has at most one large site per four buckets."""
        with scratch_scope():
            site_counts, n_rows = _count_rows_by_site(df)
            target_buckets = 1 << (n_rows // _ROWS_PER_BUCKET).bit_length()
            buckets = min(max(target_buckets, _MIN_BUCKETS), _MAX_BUCKETS)
            large_sites = _find_large_sites(site_counts, n_rows, buckets)
        return cls(
            buckets,
            "month" if n_rows >= _MONTHLY_PARTITION_THRESHOLD else "quarter",
            large_sites,
        )

    @classmethod
    def from_json(cls, payload: bytes) -> Self:
        """Deserialize a layout produced by `to_json`."""
        fields = json.loads(payload)
        return cls(**fields | {"large_sites": tuple(fields["large_sites"])})

    def to_json(self) -> bytes:
        """Serialize the layout for storage alongside the data files."""
        return json.dumps(asdict(self)).encode()

    def with_large_sites_of(self, df: DataFrame) -> Self:
        """Return a copy of this layout with dedicated shards added for the large sites in ``df``.

        All other shard assignments are unchanged.
        """
        with scratch_scope():
            large_sites = _find_large_sites(*_count_rows_by_site(df), self.buckets)
        return replace(
            self, large_sites=tuple(dict.fromkeys([*self.large_sites, *large_sites]))
        )

    @property
    def shards(self) -> int:
        """The number of shards, excluding those of large sites. It evenly divides the bucket count."""
        return min(self.buckets, _MAX_SHARDS)

    def bucket_of(self, site_id: Column) -> Column:
        """Return the bucket id that Spark assigns to a site on write."""
        return F.pmod(F.hash(site_id.cast("bigint")), F.lit(self.buckets))

    def shard_of(self, site_id: Column) -> Column:
        """Return the shard number of a site."""
        hash_shard = self.bucket_of(site_id) % self.shards
        if not self.large_sites:
            return hash_shard
        dedicated_shard = -F.array_position(
            constant_array(self.large_sites, "bigint"), site_id.cast("bigint")
        )
        return F.when(
            site_id.isin(list(self.large_sites)), dedicated_shard.cast("int")
        ).otherwise(hash_shard)

    def period_of(self, date: Column) -> Column:
        """Truncate a date to the first day of its period."""
        return F.trunc(date, self.period)

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the ``period`` and ``shard`` partition columns. A null date yields a null period."""
        return df.withColumns(
            {
                "period": self.period_of(F.col("date")),
                "shard": self.shard_of(F.col("object_id")),
            }
        )

    def is_in_place(self) -> Column:
        """Return a predicate, true for all stored rows, that shard and period match site and date.

        Combined with a filter such as ``object_id = 12``, it constant-folds into a partition filter.
        """
        in_shard = F.col("shard") == self.shard_of(F.col("object_id"))
        return in_shard & F.col("period").eqNullSafe(self.period_of(F.col("date")))


def _count_rows_by_site(df: DataFrame) -> tuple[DataFrame, int]:
    site_counts, metrics = materialize_with_metrics(
        df.groupBy("object_id").count(), n=F.sum("count")
    )
    return site_counts, metrics["n"] or 0


def _find_large_sites(
    site_counts: DataFrame, n_rows: int, buckets: int
) -> tuple[int, ...]:
    """Return large site ids, largest first. Each exceeds several buckets, which bounds the result."""
    is_large = F.col("count") > max(_LARGE_BUCKETS * n_rows // buckets, _LARGE_ROWS)
    large_sites = (
        site_counts.where(is_large).orderBy(F.desc("count"), "object_id").collect()
    )
    return tuple(site.object_id for site in large_sites)
