"""Set containment join using frequency-ordered prefix filtering.

Items are ranked by ascending frequency, so a set's first items are its most selective. The subset
prefixes form a prefix tree, and each candidate superset traverses only the branches whose items
it contains, using one equi-join per level. This leaves few candidate pairs to verify.
Based on Bouros et al., "Set containment join revisited" (2016).

If only counts are needed, `count_supersets` computes them without materializing the pairs.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import empty_array, is_subset
from siteledger.model import BIGINT, schema
from siteledger.plans.joins import splittable_join, repartition_for_compute
from siteledger.plans.ranking import with_global_row_number
from siteledger.plans.scratch import materialize
from siteledger.plans.workers import distribute_library

_COUNT_COLUMNS = ("weight", "owners", "equal_weight")
_BITMAP_BATCH_SIZE = 1 << 13


def set_key(*columns: str) -> Column:
    """Hash a sorted set and any other identifying columns into a compact key."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 224))


def containment_join(
    subsets: DataFrame, supersets: DataFrame, prefix_length: int = 3
) -> DataFrame:
    """Return all key pairs (``part``, ``whole``) where ``part`` is a subset of ``whole``.

    Each input has two columns: a unique key and an array of distinct, non-null items. Empty
    subsets match nothing. Neither side needs to be small.
    """
    candidates = find_containment_candidates(subsets, supersets, prefix_length)
    return candidates.where(is_subset("unchecked", "rest")).select("part", "whole")


def find_containment_candidates(
    subsets: DataFrame, supersets: DataFrame, prefix_length: int
) -> DataFrame:
    """Return candidate pairs where the superset has the subset's ``prefix_length`` rarest items.

    The caller must still verify that the subset's ``unchecked`` items are in the superset's ``rest``.
    """
    if prefix_length < 1:
        raise ValueError("prefix_length must be positive")
    subsets, supersets = subsets.toDF("part", "items"), supersets.toDF("whole", "items")
    ranks = _rank_items_by_frequency(supersets)
    subsets, supersets = (
        materialize(_encode_as_ranks(sets, ranks)) for sets in (subsets, supersets)
    )

    roots = supersets.withColumnRenamed("ranks", "rest").withColumn(
        "prefix", empty_array("bigint")
    )
    levels = [_extend_prefixes(repartition_for_compute(roots, "whole"), F.col("rest"))]
    for depth in range(1, prefix_length):
        branches = (
            subsets.where(F.size("ranks") > depth)
            .groupBy(F.slice("ranks", 1, depth).alias("prefix"))
            .agg(F.collect_set(F.col("ranks")[depth]).alias("branches"))
        )
        matched_paths = splittable_join(levels[-1], branches, "prefix")
        levels.append(
            _extend_prefixes(matched_paths, F.array_intersect("branches", "rest"))
        )

    probes = subsets.select(
        "part",
        F.slice("ranks", 1, prefix_length).alias("prefix"),
        F.slice("ranks", prefix_length + 1, F.size("ranks")).alias("unchecked"),
    )
    return splittable_join(reduce(DataFrame.union, levels), probes, "prefix").drop(
        "prefix"
    )


def count_supersets(
    subsets: DataFrame, supersets: DataFrame, block_size: int = 1 << 15
) -> DataFrame:
    """For each row of ``subsets``, aggregate its supersets that belong to other owners.

    Both inputs have one row per ``set`` key and non-null bigint ``owner``, with the set's
    ``items``. ``supersets`` also has a ``weight``. The result has the subset's ``set`` and
    ``owner``, the total ``weight`` of the matching supersets, their number of distinct ``owners``,
    and the total weight of exact matches as ``equal_weight``. Subsets that are empty, or that have
    an item found in no superset, are omitted.

    Each subset is compared only with the supersets that contain its rarest item. These are
    hash-partitioned by owner into blocks of about ``block_size``, so per-block counts are additive
    and pairs are never materialized.
    """
    is_self_join = subsets is supersets
    ranks = _rank_items_by_frequency(supersets)
    block_counts = ranks.select(
        "rank", F.ceil(F.col("count") / block_size).alias("n_blocks")
    )
    block = F.pmod(F.xxhash64("owner"), F.col("n_blocks")).alias("block")

    def encode_distinct_sets(df: DataFrame) -> DataFrame:
        sets = _encode_as_ranks(df.select("set", "items").distinct(), ranks)
        return materialize(sets.withColumn("ranks", F.col("ranks").cast("array<int>")))

    encoded_supersets = encode_distinct_sets(supersets)
    encoded_subsets = (
        encoded_supersets if is_self_join else encode_distinct_sets(subsets)
    )
    postings = (
        splittable_join(supersets.drop("items"), encoded_supersets.hint("merge"), "set")
        .select("*", F.posexplode("ranks").alias("place", "rank"))
        .join(block_counts, "rank")
        .withColumn("rest", F.slice("ranks", F.col("place") + 2, F.size("ranks")))
        .select("rank", block, "owner", "weight", "rest", F.size("ranks").alias("size"))
    )
    rarest_items = encoded_subsets.withColumn("rank", F.col("ranks")[0]).join(
        block_counts, "rank"
    )
    probe_owners = (
        splittable_join(
            subsets, rarest_items.select("set", "n_blocks").hint("merge"), "set"
        )
        .groupBy("set", block)
        .agg(F.collect_list("owner").alias("askers"))
    )
    probes = materialize(
        rarest_items.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .join(probe_owners.hint("merge"), ["set", "block"], "left")
        .select("rank", "block", "set", "ranks", "askers")
    )
    distribute_library(subsets.sparkSession)
    left, right = (
        repartition_for_compute(side, "rank", "block").groupBy("rank", "block")
        for side in (probes, postings)
    )
    output_schema = schema(
        subsets.select("set").schema,
        **dict.fromkeys(["owner", *_COUNT_COLUMNS], BIGINT)
    )
    counts = materialize(
        left.cogroup(right).applyInArrow(_count_in_block, output_schema)
    )
    totals = (
        counts.where(F.isnull("owner"))
        .groupBy("set")
        .agg(
            F.struct(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS]).alias(
                "overall"
            )
        )
    )
    return splittable_join(
        counts.dropna(subset="owner"), totals.hint("merge"), "set"
    ).select(
        "set",
        "owner",
        *[(F.col("overall")[name] - F.col(name)).alias(name) for name in _COUNT_COLUMNS]
    )


def _count_in_block(probes: pa.Table, postings: pa.Table) -> pa.Table:
    """Return each subset's block totals (null owner) and its counts per owner in ``askers``."""
    postings = postings.sort_by("owner")
    owners, weights, sizes = (
        postings[name].to_numpy() for name in ("owner", "weight", "size")
    )
    subsets = probes["ranks"].to_pylist()
    probe_indices = []
    output_owners = []
    counts = [np.empty((len(_COUNT_COLUMNS), 0), np.int64)]
    for i, matches in enumerate(
        _iter_superset_indices(subsets, postings["rest"].combine_chunks())
    ):
        probe_owners = probes["askers"][i].as_py() or []
        matched_owners = owners[matches]
        cumulative = np.zeros((len(_COUNT_COLUMNS), len(matches) + 1), np.int64)
        cumulative[0, 1:] = weights[matches]
        cumulative[1, 1:2], cumulative[1, 2:] = (
            1,
            matched_owners[1:] != matched_owners[:-1],
        )
        cumulative[2, 1:] = cumulative[0, 1:] * (sizes[matches] == len(subsets[i]))
        cumulative = cumulative.cumsum(axis=1)
        search_keys = np.array(probe_owners, np.int64)
        starts = matched_owners.searchsorted(search_keys)
        ends = matched_owners.searchsorted(search_keys, "right")
        counts += [cumulative[:, [-1]], cumulative[:, ends] - cumulative[:, starts]]
        probe_indices += [i] * (1 + len(probe_owners))
        output_owners += [None, *probe_owners]
    keys = [
        probes["set"].take(pa.array(probe_indices, pa.int64())),
        pa.array(output_owners, pa.int64()),
    ]
    return pa.table(
        [*keys, *np.hstack(counts)], names=["set", "owner", *_COUNT_COLUMNS]
    )


def _iter_superset_indices(
    subsets: list[list[int]], suffixes: pa.ListArray
) -> Iterator[np.ndarray]:
    """For each subset, yield the sorted indices of the ``suffixes`` that contain ``subset[1:]``."""
    items, row_indices = (
        suffixes.flatten().to_numpy(),
        pc.list_parent_indices(suffixes).to_numpy(),
    )
    order = np.argsort(items)
    items, row_indices = items[order], row_indices[order]

    @lru_cache(_BITMAP_BATCH_SIZE)
    def get_bitmap(item: int) -> np.ndarray:
        start, end = items.searchsorted(np.array([item, item + 1], items.dtype))
        has_item = np.zeros(len(suffixes), bool)
        has_item[row_indices[start:end]] = True
        return np.packbits(has_item)

    full_bitmap = np.packbits(np.ones(len(suffixes), bool))
    for subset in subsets:
        intersection = reduce(np.bitwise_and, map(get_bitmap, subset[1:]), full_bitmap)
        yield np.flatnonzero(np.unpackbits(intersection).view(bool))


def _rank_items_by_frequency(supersets: DataFrame) -> DataFrame:
    """Return each ``item`` with its superset ``count`` and its ``rank`` by ascending frequency."""
    frequencies = (
        supersets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    return with_global_row_number(frequencies, ["count", "item"], "rank")


def _encode_as_ranks(sets: DataFrame, ranks: DataFrame) -> DataFrame:
    """Encode each set as a sorted ``ranks`` array, dropping sets that have an unranked item."""
    key = sets.columns[0]
    return (
        splittable_join(
            sets.select(key, F.explode("items").alias("item")), ranks, "item", "left"
        )
        .fillna({"rank": -1})
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
        .where(F.col("ranks")[0] >= 0)
    )


def _extend_prefixes(paths: DataFrame, next_items: Column) -> DataFrame:
    """Extend each prefix by each of ``next_items``, leaving only more frequent items in ``rest``."""
    suffix_start = F.array_position("rest", F.col("next")).cast("int") + 1
    return paths.withColumn("next", F.explode(next_items)).select(
        "whole",
        F.array_append("prefix", F.col("next")).alias("prefix"),
        F.slice("rest", suffix_start, F.size("rest")).alias("rest"),
    )
