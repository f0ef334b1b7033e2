"""A bitmap inverted index that maps each work and resource to the sites that reported it.

Site ids are grouped into blocks of 32,768, and each catalogue entry has one bitmap per block in
which it was reported. A search combines bitmaps per block with OR and AND, and decodes only the
result into ids. This avoids scanning the journal or collecting a posting list in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from siteledger.model import BIGINT, STRING, Level, schema
from siteledger.operators.catalogue import (
    RESOURCE_CATALOGUE,
    get_all_entries,
    get_requested_names,
)
from siteledger.operators.facts import filter_by_names
from siteledger.operators.selection import get_reported_entries
from siteledger.plans.joins import splittable_join
from siteledger.sources.store import KeyedTable
from siteledger.sources.tables import Tables

#: Spark's bitmaps hold ``2 ** _BLOCK_BITS`` bits. They are decoded in four-byte words.
_BLOCK_BITS, _WORD_BITS = 15, 32

_POSTING_KEY = ["catalogue", "name", "id", "block"]
_POSTINGS_SCHEMA = schema(
    catalogue=STRING, name=STRING, id=BIGINT, block=BIGINT, sites=BinaryType()
)


class SiteIndex:
    """The site index stored in ``folder``. Search results match those of `operators.selection`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            folder,
            _POSTINGS_SCHEMA,
            ["catalogue"],
            key=_POSTING_KEY,
            combine=F.bitmap_or_agg,
        )

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self.table.next_number() > 0

    def build(self, tables: Tables) -> None:
        """Index the journal in ``tables``, overwriting any existing index."""
        self.table.replace(_build_postings(tables))

    def add(self, tables: Tables) -> None:
        """Upsert additional reports into the index. This operation is idempotent."""
        self.table.upsert(_build_postings(tables))

    def sites_by_ids(
        self,
        work_ids: Sequence[int] = (),
        resource_ids: Sequence[int] = (),
        level: Level | str = Level.GRANULARY,
    ) -> DataFrame:
        """Return the sites that reported any of ``work_ids`` at ``level`` or any of ``resource_ids``."""
        return self._sites_by("id", work_ids, resource_ids, level, both=False)

    def sites_by_names(
        self,
        works: Sequence[str] = (),
        resources: Sequence[str] = (),
        level: Level | str = Level.GRANULARY,
        require_both: bool = False,
    ) -> DataFrame:
        """Return the sites that reported a named work or resource (both if ``require_both`` is set)."""
        return self._sites_by("name", works, resources, level, require_both)

    def search(self, searches: DataFrame, require_both: bool = False) -> DataFrame:
        """Return the matching sites for each ``pull_id`` in a table with the ``pulls`` schema.

        ``by_work`` and ``by_resource`` indicate how each site matched.
        """
        matched_postings = splittable_join(
            self.table.read(), get_requested_names(searches), ["catalogue", "name"]
        )
        return _combine_bitmaps(matched_postings, ["pull_id"], require_both)

    def reported_names(self) -> DataFrame:
        """Return one row per ``object_id`` and reported ``catalogue`` and ``name``.

        Filters on ``catalogue`` and ``name`` are pushed down to the scan, before bitmaps are decoded.
        """
        entry_keys = ["catalogue", "name"]
        return _combine_bitmaps(
            self.table.read(), entry_keys, require_both=False
        ).select("object_id", *entry_keys)

    def _sites_by(
        self,
        column: str,
        works: Sequence,
        resources: Sequence,
        level: Level | str,
        both: bool,
    ) -> DataFrame:
        if len(works) + len(resources) == 0:
            raise ValueError("A search needs at least one work or resource")
        postings = self.table.read()
        catalogue = F.col("catalogue")
        work_postings = filter_by_names(
            postings.where(catalogue == Level(level).column), works, column
        )
        resource_postings = filter_by_names(
            postings.where(catalogue == RESOURCE_CATALOGUE), resources, column
        )
        return _combine_bitmaps(
            work_postings.union(resource_postings), [], both
        ).select("object_id")


def _build_postings(tables: Tables) -> DataFrame:
    """Build the bitmap postings, sorted by name so that lookups can skip most row groups."""
    site_id = F.col("object_id")
    return (
        get_reported_entries(tables)
        .dropna()
        .groupBy("catalogue", "id", F.shiftright(site_id, _BLOCK_BITS).alias("block"))
        .agg(
            F.bitmap_construct_agg(F.pmod(site_id, F.lit(1 << _BLOCK_BITS))).alias(
                "sites"
            )
        )
        .transform(
            splittable_join, get_all_entries(tables), ["catalogue", "id"], "left"
        )
        .orderBy(*_POSTING_KEY)
    )


def _combine_bitmaps(
    postings: DataFrame, keys: Sequence[str], require_both: bool
) -> DataFrame:
    """OR the work and resource bitmaps separately, combine the two, and decode the result into site ids."""
    is_work = (F.col("catalogue") != RESOURCE_CATALOGUE).alias("of_works")
    combine = F.bitmap_and_agg if require_both else F.bitmap_or_agg
    bitmaps = (
        postings.groupBy(*keys, "block", is_work)
        .agg(F.bitmap_or_agg("sites").alias("sites"))
        .groupBy(*keys, "block")
        .agg(
            combine("sites").alias("found"),
            F.max(F.when(F.col("of_works"), F.col("sites"))).alias("by_work"),
            F.max(F.when(~F.col("of_works"), F.col("sites"))).alias("by_resource"),
        )
    )
    if require_both:
        bitmaps = bitmaps.dropna(subset=["by_work", "by_resource"])
    site_id = (
        F.shiftleft("block", _BLOCK_BITS) + F.col("word") * _WORD_BITS + F.col("bit")
    )
    return (
        bitmaps.withColumn("word", _explode_range((1 << _BLOCK_BITS) // _WORD_BITS))
        .where(_extract_word("found") != F.lit(bytes(_WORD_BITS // 8)))
        .withColumns(
            {
                name: _word_as_bigint(name)
                for name in ("found", "by_work", "by_resource")
            }
        )
        .withColumn("bit", _explode_range(_WORD_BITS))
        .where(_has_bit("found"))
        .select(
            *keys,
            site_id.alias("object_id"),
            _has_bit("by_work"),
            _has_bit("by_resource")
        )
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _extract_word(bitmap_col: str) -> Column:
    return F.substring(
        bitmap_col, F.col("word") * (_WORD_BITS // 8) + 1, _WORD_BITS // 8
    )


def _word_as_bigint(bitmap_col: str) -> Column:
    return F.coalesce(
        F.conv(F.hex(_extract_word(bitmap_col)), 16, 10).cast("bigint"), F.lit(0)
    )


def _has_bit(word_col: str) -> Column:
    """Test whether ``bit`` is set. Bitmaps are little-endian, but the word was parsed as big-endian."""
    return (F.getbit(word_col, F.col("bit").bitwiseXOR(_WORD_BITS - 8)) == 1).alias(
        word_col
    )
