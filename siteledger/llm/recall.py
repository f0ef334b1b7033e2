"""Brute-force search over all nodes, used as ground truth or a fallback for graph search."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.neighbour_graph import NeighbourGraph
from siteledger.llm.shards import scan_shards
from siteledger.llm.shortlists import to_stored_similarity, to_unit_matrix
from siteledger.plans.ranking import top_n_per_group
from siteledger.plans.scratch import materialize


def tie_threshold(similarity: Column | np.ndarray) -> Column | np.ndarray:
    """Return the lowest value that ties with ``similarity`` within rounding error."""
    return similarity * (1 + 1e-6) - 4e-15


def find_exact_top_nodes(
    graph: NeighbourGraph, searches: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` nearest ``node`` values for each search ``owner``, including ties."""

    def build_searcher(shard: pa.Table) -> Callable:
        nodes = shard["node"].to_numpy()
        unit_vectors = to_unit_matrix(shard["point"])
        shard_k = min(k, len(nodes))

        def search_block(block: pa.RecordBatch) -> pa.RecordBatch:
            scores = to_stored_similarity(
                to_unit_matrix(block["point"]) @ unit_vectors.T
            )
            thresholds = tie_threshold(
                np.partition(scores, -shard_k, axis=1)[:, -shard_k, None]
            )
            query_idx, node_idx = np.nonzero(scores >= thresholds)
            columns = [
                block["owner"].take(query_idx),
                nodes[node_idx],
                scores[query_idx, node_idx],
            ]
            return pa.record_batch(columns, ["owner", "node", "nearness"])

        return search_block

    queries = searches.select("owner", "point")
    nodes = graph.nodes.select("node", "point")
    schema = "owner bigint, node bigint, nearness float"
    candidates = materialize(
        scan_shards(queries, nodes, graph.n_nodes, build_searcher, schema)
    )
    top_k = top_n_per_group(candidates, ["owner"], [F.desc("nearness")], k)
    thresholds = top_k.groupBy("owner").agg(
        tie_threshold(F.min("nearness")).alias("bar")
    )
    nearest = candidates.join(thresholds, "owner").where(
        F.col("nearness") >= F.col("bar")
    )
    return nearest.select("owner", "node")


def compute_recall(results: DataFrame, expected: set[tuple[int, int]]) -> float:
    """Return the fraction of ``expected`` (query_id, vec_id) pairs found, or 1 if it is empty."""
    evaluated = results.where(
        F.col("query_id").isin(list({query_id for query_id, _ in expected}))
    )
    hits = expected.intersection(
        map(tuple, evaluated.select("query_id", "vec_id").collect())
    )
    return len(hits) / len(expected) if expected else 1.0
