"""Greedy beam search over a neighbour graph, batched across all queries.

Each query keeps a beam of its best nodes so far. On every hop, newly added nodes are joined with
their edges, and their neighbours are scored in the blocks that store their vectors. A search
converges when its beam stops improving. Neither the graph nor the queries are broadcast or
collected into a single task.

A beam width that works for one table can miss neighbours in a larger one. Recall is therefore
measured against exact results for a sample of queries, and the beams are widened until it meets
the target.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.neighbour_graph import (
    NeighbourGraph,
    infer_component_type,
    dot,
    with_points,
)
from siteledger.llm.recall import find_exact_top_nodes, compute_recall, tie_threshold
from siteledger.llm.shortlists import (
    CANDIDATES_SCHEMA,
    to_stored_similarity,
    block_of,
    repartition_by_block,
    entry_threshold,
    merge_candidates,
    random_nodes,
    init_shortlists,
    to_unit_matrix,
    with_messages,
)
from siteledger.llm.tasks import map_batches
from siteledger.llm.vectors import (
    to_list_array,
    list_parent_indices,
    filter_valid_vectors,
)
from siteledger.plans.joins import splittable_join
from siteledger.plans.ranking import top_n_per_group
from siteledger.plans.scratch import materialize, scratch_scope

#: Minimum number of random entry points; a quarter of the beam width is used if that is larger.
#: A search also starts from the query's own vector if it is indexed.
_ENTRY_POINTS = 32

_NODES_PER_BATCH = 1 << 16


class SearchResult(NamedTuple):
    """The matches, their measured recall, and the final beam width (None for a full scan)."""

    matches: DataFrame
    recall: float
    beam_width: int | None


def find_nearest_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int, **options
) -> DataFrame:
    """Run `search_graph` and return only the matches. See that function for the options."""
    return search_graph(graph, queries, k, **options).matches


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    min_recall: float = 0.93,
    n_probes: int = 256,
    max_beam_width: int = 1 << 13,
    exclude_own_id: bool = True,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> SearchResult:
    """Find the approximate ``k`` nearest neighbours of each query.

    Matches have the columns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the
    double-precision cosine similarity of the original vectors, with ties broken by ascending id.

    The beam width starts at ``beam_width`` and doubles until recall reaches ``min_recall``. Recall
    is measured by id against an exact search for ``n_probes`` sampled queries. ``max_beam_width``
    bounds memory per query; if recall is still too low, all queries fall back to a full scan.

    If a query has fewer than ``k`` candidates, all are returned. Queries are validated like the
    input of `build_graph`. An empty graph or query table produces an empty result.
    """
    if min(k, n_probes) < 1:
        raise ValueError("k and n_probes must be positive")
    valid_queries = filter_valid_vectors(queries, vec_id, vector)
    query_points = with_points(
        valid_queries, graph.dimensions, infer_component_type(queries, vector)
    )
    # Queries with identical vectors share a search, and rows with identical vectors tie on score.
    query_points = query_points.withColumn("owner", F.xxhash64("digest"))
    rows = top_n_per_group(graph.rows.drop("point"), ["digest"], ["vec_id"], k + 1)
    rows = materialize(
        rows.join(graph.nodes, "digest").select("node", "vec_id", "vector")
    )
    rerank = partial(_rerank_by_exact_cosine, rows, k=k, exclude_own_id=exclude_own_id)

    probes = materialize(
        query_points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_probes)
    )
    exact_matches = rerank(
        probes, find_exact_top_nodes(graph, probes.dropDuplicates(["owner"]), k + 1)
    )
    ground_truth = set(map(tuple, exact_matches.select("query_id", "vec_id").collect()))

    width = max(beam_width, k + 1)
    beams = _init_beams(graph, query_points, max(_ENTRY_POINTS, width // 4, k + 1))
    while True:
        beams = _run_beam_search(graph, beams, width)
        matches = materialize(rerank(query_points, _select_top_nodes(beams, k + 1)))
        if (recall := compute_recall(matches, ground_truth)) >= min_recall:
            return SearchResult(matches, recall, width)
        if width >= min(max_beam_width, graph.n_nodes):
            return SearchResult(
                rerank(query_points, find_exact_top_nodes(graph, beams, k + 1)),
                1.0,
                None,
            )
        width = min(2 * width, max_beam_width)
        beams = beams.withColumn("fresh", random_nodes(width // 4, graph.n_nodes))


def _init_beams(
    graph: NeighbourGraph, asked: DataFrame, n_entry_points: int
) -> DataFrame:
    distinct_queries = asked.select("owner", "point", "digest").dropDuplicates(
        ["owner"]
    )
    searches = distinct_queries.join(graph.nodes.drop("point"), "digest", "left")
    query_node = F.array_compact(F.array("node"))
    entry_points = F.array_union(
        random_nodes(n_entry_points, graph.n_nodes), query_node
    )
    return materialize(init_shortlists(searches, entry_points))


def _run_beam_search(graph: NeighbourGraph, beams: DataFrame, width: int) -> DataFrame:
    """Expand the beams from their current nodes and ``fresh`` entry points until all converge.

    A beam that does not improve on a hop is excluded from later hops.
    """

    def get_neighbours(nodes_col: str) -> DataFrame:
        frontier = beams.select("owner", F.explode(nodes_col).alias("node"))
        return splittable_join(frontier, graph.links, "node").select(
            "owner", "neighbours"
        )

    with scratch_scope() as keep:
        reached_nodes, converged = (
            get_neighbours("nodes").union(beams.select("owner", "fresh")),
            [],
        )
        while True:
            candidates = _score_reached_nodes(graph, beams, reached_nodes, width)
            merged, n_fresh = merge_candidates(beams, candidates, width, graph.n_blocks)
            converged.append(merged.where(F.size("fresh") == 0))
            if not n_fresh:
                return keep(reduce(DataFrame.union, converged))
            beams = merged.where(F.size("fresh") > 0)
            reached_nodes = get_neighbours("fresh")


def _score_reached_nodes(
    graph: NeighbourGraph, beams: DataFrame, reached_nodes: DataFrame, width: int
) -> DataFrame:
    """Score the reached nodes and return those that would improve each beam.

    Rows are sorted so that a task loads a block's vectors before streaming its scoring requests.
    """
    n_blocks = graph.n_blocks
    point_type = dict(beams.dtypes)["point"]
    new_nodes = F.array_except(F.flatten("mail.neighbours"), "nodes")
    to_score = with_messages(beams, reached_nodes, n_blocks).select(
        "owner", "point", entry_threshold(width), new_nodes
    )
    requests = map_batches(
        to_score.toDF("owner", "point", "bar", "nodes"),
        lambda batches: (
            _split_requests_by_block(batch, n_blocks)
            for batch in _rebatch_by_node_count(batches)
        ),
        f"owner bigint, point {point_type}, bar float, nodes array<bigint>, block int",
    )
    node_vectors = graph.nodes.select(
        F.col("node").alias("owner"), "point", block_of("node", n_blocks)
    )
    partitioned = repartition_by_block(
        requests.unionByName(node_vectors, allowMissingColumns=True), n_blocks
    )
    ordered = partitioned.sortWithinPartitions("block", F.isnotnull("nodes"), "owner")
    return map_batches(
        ordered,
        lambda batches: _process_block_requests(batches, n_blocks),
        CANDIDATES_SCHEMA,
    )


def _split_requests_by_block(batch: pa.RecordBatch, n_blocks: int) -> pa.RecordBatch:
    """Split each query's node list into one request per block."""
    nodes = batch["nodes"].flatten().to_numpy()
    keys = list_parent_indices(batch["nodes"]) * n_blocks + nodes % n_blocks
    request_keys, sizes = np.unique(keys, return_counts=True)
    row_indices, block_ids = np.divmod(request_keys, n_blocks)
    return (
        batch.drop_columns("nodes")
        .take(row_indices)
        .append_column("nodes", to_list_array(nodes[np.argsort(keys)], sizes))
        .append_column("block", pa.array(block_ids, pa.int32()))
    )


def _process_block_requests(
    batches: Iterable[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    current_block, vectors = None, None
    for batch in _rebatch_by_node_count(batches):
        block_ids, starts, sizes = np.unique(
            batch["block"], return_index=True, return_counts=True
        )
        for block_id, block_batch in zip(block_ids, map(batch.slice, starts, sizes)):
            n_vectors = block_batch["nodes"].null_count
            if n_vectors:
                new_vectors = to_unit_matrix(block_batch["point"][:n_vectors])
                current_block, vectors = block_id, (
                    np.vstack([vectors, new_vectors])
                    if block_id == current_block
                    else new_vectors
                )
            if n_vectors < block_batch.num_rows:
                yield _find_beam_improvements(
                    block_batch[n_vectors:], vectors, n_blocks
                )


def _find_beam_improvements(
    requests: pa.RecordBatch, vectors: np.ndarray, n_blocks: int
) -> pa.RecordBatch:
    row_indices = list_parent_indices(requests["nodes"])
    nodes = requests["nodes"].flatten().to_numpy()
    pairs = to_unit_matrix(requests["point"])[row_indices], vectors[nodes // n_blocks]
    similarities = to_stored_similarity(np.einsum("ij,ij->i", *pairs))
    above_threshold = similarities > requests["bar"].to_numpy()[row_indices]
    counts = np.bincount(row_indices[above_threshold], minlength=requests.num_rows)
    columns = [
        requests["owner"],
        *(
            to_list_array(values[above_threshold], counts)
            for values in (nodes, similarities)
        ),
    ]
    return pa.record_batch(columns, ["owner", "nodes", "nearness"]).filter(counts > 0)


def _rebatch_by_node_count(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the total number of nodes listed in each."""
    for batch in batches:
        batch_ids = (
            np.cumsum(batch["nodes"].value_lengths().fill_null(0)) // _NODES_PER_BATCH
        )
        _, starts, sizes = np.unique(batch_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def _select_top_nodes(beams: DataFrame, top_n: int) -> DataFrame:
    """Return each beam's best ``top_n`` nodes, plus any within rounding error of the cutoff."""
    threshold = tie_threshold(entry_threshold(top_n))
    top_nodes = F.filter("nodes", lambda _, i: F.col("nearness")[i] >= threshold)
    return beams.select("owner", F.explode(top_nodes).alias("node"))


def _rerank_by_exact_cosine(
    rows: DataFrame, asked: DataFrame, front: DataFrame, k: int, exclude_own_id: bool
) -> DataFrame:
    """Join the candidate nodes in ``front`` to their rows and rank by exact cosine similarity."""
    queries = asked.select("owner", "vec_id", "vector").toDF(
        "owner", "query_id", "query"
    )
    pairs = splittable_join(splittable_join(queries, front, "owner"), rows, "node")
    if exclude_own_id:
        pairs = pairs.where(F.col("query_id") != F.col("vec_id"))
    query, candidate = F.col("query"), F.col("vector")
    cosine = dot(query, candidate) / (
        F.sqrt(dot(query, query)) * F.sqrt(dot(candidate, candidate))
    )
    scored = pairs.select("query_id", "vec_id", cosine.alias("score"))
    return top_n_per_group(scored, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )
