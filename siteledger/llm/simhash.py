"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the
search, and the result is exact: no pair within the Hamming distance threshold is missed.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm.golay import GUARANTEED_DISTANCE, compute_fuzzy_join_keys
from siteledger.llm.tasks import (
    map_batches,
    sanitize_text,
    unused_column_name,
    with_computed_columns,
)
from siteledger.plans.components import connected_components
from siteledger.plans.joins import (
    broadcast_if_small,
    salted_join,
    splittable_join,
    repartition_for_compute,
)
from siteledger.plans.scratch import materialize, materialize_with_metrics

_HASH_SEED = 42

#: Per-task batch sizes for shingles, fingerprints and comparisons.
_SHINGLES_AT_ONCE = 1 << 16
_KEYED_AT_ONCE = 1 << 12
_COMPARED_AT_ONCE = 1 << 21


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and near-duplicate group.

    Fingerprints match when they differ in at most ``max_distance`` bits, and groups are the
    connected components of those matches. ``component_id`` is the group's smallest id.
    ``group_key`` is its smallest fingerprint, which identifies it even with null or duplicate ids.

    Null and empty texts have fingerprint zero and match like any other. Duplicate rows are all
    returned, null ids are ignored when choosing the smallest, and empty input gives empty output.
    Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    fingerprints = materialize(with_fingerprints(hashed, shingle_words).drop("text"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )

    roots = connected_components(find_near_duplicate_edges(distinct, max_distance))
    grouped = distinct.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("group_key")
    )
    component_ids = grouped.groupBy("group_key").agg(
        F.min("doc_id").alias("component_id")
    )
    labels = salted_join(
        grouped.drop("doc_id"), component_ids, "group_key", "fingerprint"
    )
    return salted_join(fingerprints, labels, "fingerprint", "doc_id").select(
        "doc_id", "text_hash", "fingerprint", "group_key", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `group_near_duplicates`, with all its columns.

    The row with the smallest id is kept, nulls last. Ties are broken by the text hash and then
    by a hash of the whole row; identical rows are reduced to one.

    Rows to drop are matched by id and text hash. As long as those keys are small enough to
    broadcast, only the texts of rows with duplicate keys are shuffled.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    key_col = unused_column_name(docs, "_key")
    rank_col = unused_column_name(docs, "_place")

    def build_row_key(doc_id: Column, text_hash: Column) -> Column:
        return F.struct(
            doc_id.isNull().alias("last"), doc_id.alias("id"), text_hash.alias("hash")
        )

    row_key = build_row_key(F.col("doc_id"), F.col("text_hash")).alias("own")
    members = materialize(groups.groupBy("group_key", row_key).count())
    group_stats = members.groupBy("group_key").agg(
        F.min("own").alias("first"), F.sum("count").alias("n")
    )
    is_canonical = F.col("own") == F.col("first")
    drop_keys, metrics = materialize_with_metrics(
        splittable_join(members, group_stats.where(F.col("n") > 1), "group_key")
        .where(~is_canonical | (F.col("count") > 1))
        .select(
            F.col("own").cast("string").alias(key_col), is_canonical.alias("repeated")
        ),
        n_repeated=F.count_if("repeated"),
    )

    keyed = docs.withColumn(
        key_col,
        build_row_key(F.col(id_col), F.xxhash64(sanitize_text(text_col))).cast(
            "string"
        ),
    )
    deduplicated = keyed.join(
        broadcast_if_small(drop_keys.select(key_col)), key_col, "left_anti"
    )
    if metrics["n_repeated"]:
        # Spark prunes duplicates before this window's shuffle, so heavily repeated keys are safe.
        window = Window.partitionBy(key_col).orderBy(
            F.xxhash64(F.struct("*").cast("string"))
        )
        ties = keyed.join(
            broadcast_if_small(drop_keys.where("repeated")), key_col, "left_semi"
        )
        canonical = ties.withColumn(rank_col, F.row_number().over(window)).where(
            F.col(rank_col) == 1
        )
        deduplicated = deduplicated.union(canonical.drop(rank_col))
    return deduplicated.drop(key_col)


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` column computed over each full text; see `fingerprint`."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [fingerprint(value.as_py(), shingle_words) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array(fingerprints, pa.int64())], ["fingerprint"]
        )

    return with_computed_columns(
        docs,
        compute_fingerprints,
        "fingerprint bigint",
        sanitize_text(text_col).cast("binary"),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each
    time. A text shorter than ``shingle_words`` words is one shingle; one with no words gives zero.
    """
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        votes += 2 * bit_counts - len(batch)
    return int(np.packbits(votes > 0).view(np.int64)[0])


def find_near_duplicate_edges(
    distinct: DataFrame, max_distance: int = 3, slice_size: int = 1024
) -> DataFrame:
    """Return edges (``one``, ``other``) that transitively connect pairs within ``max_distance``.

    ``distinct`` has one row per ``fingerprint``. Fingerprints that share a join key are packed
    into slices of about ``slice_size``, the slices are self-joined on the key, and the Hamming
    distances are verified. This splits a skewed key into many tasks of bounded size, and each task
    reduces its verified pairs to a spanning forest.
    """
    if not 0 <= max_distance <= GUARANTEED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {GUARANTEED_DISTANCE}")

    def add_join_keys(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _KEYED_AT_ONCE):
                fingerprints = batch.column(0).to_numpy()[
                    start : start + _KEYED_AT_ONCE
                ]
                indices, keys = compute_fuzzy_join_keys(fingerprints)
                yield pa.record_batch(
                    {"key": keys, "fingerprint": fingerprints[indices]}
                )

    def verify_pairs(batches):
        for batch in batches:
            for src, dst in _verify_candidate_pairs(
                batch["left"], batch["right"], max_distance
            ):
                yield pa.record_batch(
                    _build_spanning_forest(src, dst), ["one", "other"]
                )

    fingerprints = repartition_for_compute(
        distinct.select("fingerprint"), "fingerprint"
    )
    keyed = map_batches(fingerprints, add_join_keys, "key bigint, fingerprint bigint")
    shared_keys = keyed.groupBy("key").count().where(F.col("count") > 1)
    slice_id = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / slice_size))
    # Force a sort-merge join: Spark sizes the keys by their input and would broadcast them all.
    slices = materialize(
        splittable_join(keyed, shared_keys.hint("merge"), "key")
        .groupBy("key", slice_id.alias("slice"))
        .agg(F.collect_list("fingerprint").alias("left"))
    )
    # Fingerprints repeat across many keys, so the slices are far larger in memory than on disk.
    right_slices = slices.toDF("key", "facing", "right").hint("merge")
    pairs = splittable_join(slices, right_slices, "key").where(
        F.col("slice") <= F.col("facing")
    )
    repartitioned = repartition_for_compute(pairs, "key", "slice", "facing").select(
        "left", "right"
    )
    return map_batches(repartitioned, verify_pairs, "one bigint, other bigint")


def _verify_candidate_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs within ``max_distance`` across each row's two lists, in bounded batches."""
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(left)), left.value_lengths())
    sizes = right.value_lengths().to_numpy().astype(np.int64)
    starts = (np.cumsum(sizes) - sizes)[row_indices]
    counts = sizes[row_indices]
    splits = np.flatnonzero(np.diff(np.cumsum(counts) // _COMPARED_AT_ONCE)) + 1
    for src, start, count in zip(
        *(np.split(arr, splits) for arr in (left_values, starts, counts))
    ):
        src = np.repeat(src, count)
        dst = right_values[
            np.arange(len(src)) + np.repeat(start + count - np.cumsum(count), count)
        ]
        is_match = (np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance) & (
            src != dst
        )
        yield src[is_match], dst[is_match]


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = root != np.arange(len(nodes))
    return [nodes[has_parent], nodes[root[has_parent]]]
