"""Build an approximate k-nearest-neighbour graph over all vectors with NN-descent.

The method is that of Dong, Charikar and Li ("Efficient k-nearest neighbor graph construction for
generic similarity measures", 2011): a neighbour's neighbour is likely a neighbour. Each iteration
joins every node's neighbours with their vectors, compares them pairwise and keeps the closer
matches, until the edges converge.

Sorting by random projections puts similar vectors near each other. The initial edges connect nodes
that are close in these orderings, and each block is a contiguous range of one ordering. A vector is
shuffled once per block that needs it, so clustered data needs little shuffling. Identical vectors
share one node and incoming edges are sampled, which bounds the group size of every node.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import empty_array
from siteledger.llm.shards import rebatch_rows
from siteledger.llm.shortlists import (
    SIMILARITY_FLOOR,
    CANDIDATES_SCHEMA,
    to_stored_similarity,
    block_of,
    repartition_by_block,
    entry_threshold,
    merge_candidates,
    init_shortlists,
    to_unit_matrix,
)
from siteledger.llm.tasks import map_batches, with_computed_columns
from siteledger.llm.vectors import (
    to_list_array,
    to_padded_matrix,
    list_parent_indices,
    filter_valid_vectors,
)
from siteledger.plans.joins import repartition_for_compute
from siteledger.plans.ranking import with_global_row_number, top_n_per_group
from siteledger.plans.scratch import materialize, materialize_with_count, release

#: Maximum number of candidates selected for a node from each neighbourhood.
_PICKS = 8

#: Number of random orderings that seed the edges, and of nodes compared per batch in each.
_ORDERS, _SEED_RUN = 8, 2048

#: Number of projection sign bits in a sort key. They are followed by one projection's value.
_SIGNS = 31

_PIVOTS_PER_BATCH = 64


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index of three materialized tables, reusable across searches."""

    #: Every indexed row: ``vec_id``, its original ``vector`` and the vector's ``digest``.
    rows: DataFrame
    #: Each distinct ``digest`` with its vector as ``point`` and a zero-based ``node`` id.
    nodes: DataFrame
    #: Each ``node`` with its ``neighbours``: its nearest forward and reverse neighbours.
    links: DataFrame
    n_nodes: int
    n_blocks: int
    dimensions: int


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    min_change: float = 0.02,
    block_bytes: int = 2 << 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> NeighbourGraph:
    """Index every valid row for cosine search, linking each node to ``degree`` near neighbours.

    NN-descent stops once the fraction of edges updated in an iteration is at most ``min_change``.
    A block's own vectors take ``block_bytes`` in single precision; a task holds the vectors of up
    to ``2 * degree + 1`` blocks.

    Rows with a null id, or whose vector is null, zero or has a null or non-finite component, are
    dropped. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are padded
    with zeros. An empty table gives an empty graph, and other columns are ignored.
    """
    if degree < 1 or min_change < 0:
        raise ValueError("degree must be positive, and min_change must not be negative")
    valid_vectors = filter_valid_vectors(vectors, vec_id, vector)
    dimensions = valid_vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = with_points(valid_vectors, dimensions, infer_component_type(vectors, vector))
    distinct_points = rows.groupBy("digest").agg(F.any_value("point").alias("point"))
    keyed_points, n_nodes = materialize_with_count(
        with_computed_columns(
            distinct_points, _places, "places array<bigint>", F.col("point")
        )
    )
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        parallelism, math.ceil(n_nodes * 4 * max(dimensions, 64) / block_bytes)
    )
    nodes = with_global_row_number(
        keyed_points, ["places", "digest"], "node"
    ).withColumn("node", _renumber_by_block(F.col("node"), n_nodes, n_blocks))
    release(keyed_points)

    shortlists = init_shortlists(
        nodes.withColumnRenamed("node", "owner"), empty_array("bigint")
    )
    shortlists, _ = merge_candidates(
        shortlists, _generate_seed_candidates(nodes), degree, n_blocks
    )
    for iteration in count():
        candidates = _generate_descent_candidates(
            shortlists, degree, n_blocks, iteration
        )
        shortlists, n_updated = merge_candidates(
            shortlists, candidates, degree, n_blocks
        )
        if n_updated <= min_change * degree * n_nodes:
            break

    edges = shortlists.select(
        "owner", F.inline(F.arrays_zip("nodes", "nearness"))
    ).toDF("owner", "node", "nearness")
    incoming_edges = top_n_per_group(
        edges, ["node"], [F.desc("nearness"), "owner"], degree
    )
    links = (
        shortlists.select(F.col("owner").alias("node"), "nodes")
        .union(incoming_edges.select("node", F.array("owner")))
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("neighbours"))
    )
    links = materialize(links)
    release(shortlists)
    nodes = nodes.drop("places")
    return NeighbourGraph(rows, nodes, links, n_nodes, n_blocks, dimensions)


def infer_component_type(vectors: DataFrame, vector: str) -> str:
    """Return the narrowest type that holds a vector column's components without precision loss."""
    return (
        "float" if vectors.select(vector).dtypes[0][1] == "array<float>" else "double"
    )


def with_points(
    valid_vectors: DataFrame, dimensions: int, component_type: str
) -> DataFrame:
    """Materialize the rows with a finite, non-zero norm, deduplicated by ``vec_id``.

    Adds ``point``, the vector padded or truncated to ``dimensions``, and its ``digest``.
    """
    squared_norm = dot(F.col("vector"), F.col("vector"))
    rows = (
        valid_vectors.where((squared_norm > 0) & (squared_norm < float("inf")))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    resized = F.slice(
        F.concat("vector", F.array_repeat(F.lit(0.0), dimensions)), 1, dimensions
    )
    digest = F.concat_ws(
        " ", *[F.hex(F.xxhash64(F.lit(salt), resized)) for salt in (0, 1)]
    )
    point = resized.cast(f"array<{component_type}>")
    return materialize(rows.withColumns({"point": point, "digest": digest}))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of doubles, over the components present in both."""
    products = F.zip_with(left, right, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _places(points: pa.Array) -> pa.Array:
    """Compute each vector's sort key for every random-projection ordering."""
    unit_vectors = to_unit_matrix(points)
    planes = np.random.default_rng(0).normal(
        size=(unit_vectors.shape[1], _ORDERS * (_SIGNS + 1))
    )
    projections = (unit_vectors @ (planes / np.linalg.norm(planes, axis=0))).reshape(
        -1, _SIGNS + 1
    )
    sign_bits = (projections[:, 1:] > 0) @ (1 << np.arange(_SIGNS))
    sort_keys = sign_bits << 32 | ((projections[:, 0] + 1.5) * 2**30).astype(np.int64)
    return pa.StructArray.from_arrays(
        [to_list_array(sort_keys, np.full(len(unit_vectors), _ORDERS))], ["places"]
    )


def _renumber_by_block(rank: Column, n_nodes: int, n_blocks: int) -> Column:
    """Map ranks to node ids so that consecutive ranks share a block (id modulo ``n_blocks``)."""
    block_size, n_larger_blocks = divmod(n_nodes, n_blocks)
    in_larger_block = rank < n_larger_blocks * (block_size + 1)
    block = F.when(in_larger_block, F.floor(rank / (block_size + 1))).otherwise(
        F.floor((rank - n_larger_blocks) / max(block_size, 1))
    )
    return (
        rank - block * block_size - F.least(block, F.lit(n_larger_blocks))
    ) * n_blocks + block


def _generate_seed_candidates(nodes: DataFrame) -> DataFrame:
    """Generate initial candidates from the most similar nearby nodes in each random ordering."""

    def find_top_candidates(batches):
        for batch in rebatch_rows(_SEED_RUN, batches):
            node_ids, unit_vectors = batch["node"].to_numpy(), to_unit_matrix(
                batch["point"]
            )
            gram = np.where(
                node_ids[:, None] != node_ids,
                to_stored_similarity(unit_vectors @ unit_vectors.T),
                SIMILARITY_FLOOR,
            )
            k = min(_PICKS, len(node_ids))
            top_indices = np.argpartition(gram, -k, axis=1)[:, -k:]
            candidates = (
                node_ids[top_indices],
                np.take_along_axis(gram, top_indices, axis=1),
            )
            columns = [
                to_list_array(values.ravel(), np.full(len(node_ids), k))
                for values in candidates
            ]
            yield pa.record_batch([node_ids, *columns], ["owner", "nodes", "nearness"])

    exploded = nodes.select(
        "node", "point", F.posexplode("places").alias("order", "place")
    )
    return map_batches(
        exploded.orderBy("order", "place").select("node", "point"),
        find_top_candidates,
        CANDIDATES_SCHEMA,
    )


def _generate_descent_candidates(
    shortlists: DataFrame, degree: int, n_blocks: int, iteration: int
) -> DataFrame:
    """Generate candidates for each node from the most similar of its neighbours' neighbours.

    Each edge adds both endpoints to each other's neighbourhood. Every iteration resamples at most
    ``degree`` incoming edges per node, so a neighbourhood has at most ``2 * degree + 1`` members,
    and a node belongs to at most that many neighbourhoods.
    """
    edges = shortlists.select(
        "owner", "fresh", F.explode(F.array_union("nodes", "fresh")).alias("node")
    )
    edges = edges.select(
        "owner", "node", F.array_contains("fresh", F.col("node")).alias("is_new")
    )
    sampled_edges = top_n_per_group(
        edges, ["node"], [F.xxhash64("owner", "node", F.lit(iteration))], degree
    )
    endpoints = [
        F.struct(F.col(member).alias("owner"), F.col(pivot).alias("pivot"), "is_new")
        for member, pivot in (("owner", "node"), ("node", "owner"))
    ]
    memberships = sampled_edges.select(F.inline(F.array(*endpoints))).union(
        shortlists.select("owner", "owner", F.lit(False))
    )
    members = (
        repartition_for_compute(memberships, "owner")
        .groupBy("owner", block_of("pivot", n_blocks))
        .agg(F.collect_list(F.struct("pivot", "is_new")).alias("seats"))
        .join(
            shortlists.select("owner", "point", entry_threshold(degree).alias("bar")),
            "owner",
        )
    )
    return (
        repartition_by_block(members, n_blocks)
        .groupBy("block")
        .applyInArrow(_local_join, CANDIDATES_SCHEMA)
    )


def _local_join(block: pa.Table) -> pa.Table:
    """Find each member's top candidates above its threshold, in every neighbourhood of a block.

    Pairs in which neither member is new have already been compared and are skipped.
    """
    block = block.sort_by("owner")
    node_ids = block["owner"].to_numpy()
    thresholds = block["bar"].to_numpy()
    unit_vectors = to_unit_matrix(block["point"])
    memberships = block["seats"].combine_chunks()
    member_rows = list_parent_indices(memberships)
    pivots, is_new = (
        field.to_numpy(zero_copy_only=False)
        for field in memberships.flatten().flatten()
    )
    neighbourhoods = _build_neighbourhood_matrix(pivots, member_rows, is_new)

    candidates = np.zeros((len(member_rows), _PICKS), np.int32)
    similarities = np.full((len(member_rows), _PICKS), SIMILARITY_FLOOR, np.float32)
    for start in range(0, len(neighbourhoods), _PIVOTS_PER_BATCH):
        batch = neighbourhoods[start : start + _PIVOTS_PER_BATCH]
        width = batch.shape[1]
        members = member_rows[batch]
        new_mask = is_new[batch]
        vectors = unit_vectors[members]
        gram = to_stored_similarity(
            vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
        )
        pair_mask = (new_mask[:, :, None] | new_mask[:, None, :]) & (batch >= 0)[
            :, None, :
        ]
        gram = np.where(pair_mask & ~np.eye(width, dtype=bool), gram, SIMILARITY_FLOOR)
        pivot, slot = np.nonzero(batch >= 0)
        for rank in range(_PICKS):
            best = gram[pivot, slot].argmax(axis=1)
            above_threshold = gram[pivot, slot, best] > thresholds[members[pivot, slot]]
            pivot = pivot[above_threshold]
            slot = slot[above_threshold]
            best = best[above_threshold]
            candidates[batch[pivot, slot], rank] = members[pivot, best]
            similarities[batch[pivot, slot], rank] = gram[pivot, slot, best]
            gram[pivot, slot, best] = SIMILARITY_FLOOR

    is_valid = similarities > SIMILARITY_FLOOR
    counts = np.bincount(member_rows, is_valid.sum(axis=1))
    columns = [
        node_ids,
        to_list_array(node_ids[candidates[is_valid]], counts),
        to_list_array(similarities[is_valid], counts),
    ]
    return pa.table(columns, ["owner", "nodes", "nearness"]).filter(counts > 0)


def _build_neighbourhood_matrix(
    pivots: np.ndarray, member_rows: np.ndarray, is_new: np.ndarray
) -> np.ndarray:
    """Build one row of membership indices per pivot, padded with -1, deduplicating mutual edges."""
    indices = np.lexsort((~is_new, member_rows, pivots))
    is_duplicate = ~np.diff([pivots[indices], member_rows[indices]], prepend=-1).any(
        axis=0
    )
    indices = indices[~is_duplicate]
    return to_padded_matrix(
        to_list_array(indices, np.unique(pivots[indices], return_counts=True)[1]),
        fill=-1,
    )
