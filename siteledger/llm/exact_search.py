"""Exact top-k inner product search using no-random-access aggregation.

Implements the NRA algorithm of Fagin, Lotem and Naor ("Optimal aggregation algorithms for
middleware", 2003). A task sorts each of its candidate shards once per component and answers all
queries from those sorted lists. Spark then merges the per-shard results into a global top k for
each query.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.shards import scan_shards
from siteledger.llm.vectors import to_padded_matrix, filter_valid_vectors
from siteledger.plans.ranking import top_n_per_group
from siteledger.plans.scratch import materialize_with_metrics

_INT64_INFO = np.iinfo(np.int64)
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint, magnitude double"

#: High-dimensional vectors get smaller shards, limiting a task's sorted lists and cached chunks
#: to about 100 MB.
_SHARD_COMPONENTS = 1 << 18

_as_integers = np.frompyfunc(int, 1, 1)


class TopKResult(NamedTuple):
    """The top candidates for each query and the scan depth needed to confirm them."""

    queries: np.ndarray
    candidates: np.ndarray
    depths: np.ndarray


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    exclude_own_id: bool = True,
    shard_rows: int = 4096,
    block_rows: int = 64,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component x is quantized to ``floor(scale * x)``, and the score is the exact inner product
    of those integers. Ties are broken by ascending id. If a query has fewer than ``k`` candidates,
    all are returned.

    Rows with a null id or vector, or a null or non-finite component, are skipped. Duplicate ids
    keep the lexicographically smallest vector. Shorter vectors are zero-padded. A score that
    overflows 64 bits is returned as null but still ranked by its value. Empty input produces an
    empty result, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_vectors = _quantize_vectors(queries, vec_id, vector, scale)
    candidate_vectors, metrics = materialize_with_metrics(
        _quantize_vectors(candidates, vec_id, vector, scale),
        n=F.count("*"),
        width=F.max(F.size("vector")),
    )
    shard_rows = min(shard_rows, math.ceil(_SHARD_COMPONENTS / (metrics["width"] or 1)))
    searcher = partial(_make_searcher, k=k, exclude_own_id=exclude_own_id)
    matches = scan_shards(
        query_vectors,
        candidate_vectors,
        metrics["n"],
        searcher,
        _MATCH_SCHEMA,
        shard_rows,
        block_rows,
    )
    order = [F.desc("magnitude"), F.desc("score"), "vec_id"]
    return top_n_per_group(matches, ["query_id"], order, k).select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


class SortedLists:
    """A shard's candidates, sorted by each component in both descending and ascending order.

    A query scans the descending list for its positive components and the ascending list otherwise.
    The latter stores negated values, so all lists descend and all weights are non-negative.
    """

    def __init__(self, candidates: np.ndarray):
        values = np.vstack([candidates.T, -candidates.T])
        self._owners = np.argsort(-values, axis=1, kind="stable")
        self._values = np.take_along_axis(values, self._owners, axis=1)
        # All queries scan the lists in the same chunks, so build each chunk once and cache it.
        self._runs: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}

    def top_k(self, queries: np.ndarray, k: int) -> TopKResult:
        """Scan the sorted lists until no other candidate can enter any query's top k.

        Values are relative to their list's minimum. Each chunk adds its values to the lower bounds.
        An unread value cannot exceed the last one read, which gives the upper bounds. Candidates
        that can no longer qualify for any active query are pruned. Ties go to the lower index.
        """
        n = self._values.shape[1]
        k = min(k, n)
        weights = np.maximum(np.hstack([queries, -queries]), 0)
        active_queries = np.arange(len(queries))
        active_candidates = np.arange(n)
        offset = 0
        results = []
        lower = np.zeros((len(queries), n), queries.dtype)
        while len(active_queries):
            depth = min(n, offset + max(k, min(3 * offset, (n - offset) // 2), n // 16))
            if (chunk_key := (offset, depth, queries.dtype)) not in self._runs:
                self._runs[chunk_key] = self._read(*chunk_key)
            chunk_values, unread_bounds = self._runs[chunk_key]
            if len(active_candidates) < n:
                chunk_values = chunk_values[active_candidates]
                unread_bounds = unread_bounds[active_candidates]
            lower += weights @ chunk_values.T
            upper = weights @ unread_bounds.T
            upper += lower

            candidate_mask = _select_top_k_candidates(lower, upper, k)
            done = np.count_nonzero(candidate_mask, axis=1) == k
            rows, top_indices = np.nonzero(candidate_mask[done])
            results.append(
                (
                    active_queries[done][rows],
                    active_candidates[top_indices],
                    np.full(len(rows), depth),
                )
            )

            keep_mask = candidate_mask[~done].any(axis=0)
            if done.any() or not keep_mask.all():
                lower = lower[~done][:, keep_mask]
            active_queries = active_queries[~done]
            weights = weights[~done]
            active_candidates = active_candidates[keep_mask]
            offset = depth
        return TopKResult(*map(np.concatenate, zip(*results)))

    def _read(
        self, start: int, stop: int, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's values and upper bounds on unread values, by candidate and list."""
        values = _as_integers(self._values) if dtype == object else self._values
        values, list_indices = (
            values[:, start:stop] - values[:, -1:],
            np.arange(len(values))[:, None],
        )
        chunk_values, unread_bounds = np.zeros((2, *self._values.T.shape), dtype)
        chunk_values[self._owners[:, start:stop], list_indices] = values
        unread_bounds[self._owners[:, stop:], list_indices] = values[:, -1:]
        return chunk_values, unread_bounds


def _select_top_k_candidates(
    lower: np.ndarray, upper: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of each query's current top k and the candidates that could still enter it."""
    threshold = np.partition(lower, -k, axis=1)[:, -k, None]
    candidate_mask = upper >= threshold
    # Break ties only where they could determine whether the query is done.
    needs_tiebreak = np.count_nonzero(upper > threshold, axis=1) <= k
    lower = lower[needs_tiebreak]
    upper = upper[needs_tiebreak]
    threshold = threshold[needs_tiebreak]
    remaining_slots = k - np.count_nonzero(lower > threshold, axis=1, keepdims=True)
    wins_tie = (
        np.cumsum(lower == threshold, axis=1) - (lower == threshold) < remaining_slots
    )
    candidate_mask[needs_tiebreak] = (upper > threshold) | (
        upper == threshold
    ) & wins_tie
    return candidate_mask


def _make_searcher(shard: pa.Table, k: int, exclude_own_id: bool) -> Callable:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    candidates = np.floor(to_padded_matrix(shard["vector"], 1))
    sorted_lists = SortedLists(candidates)
    n_dims = candidates.shape[1]
    max_abs = np.abs(candidates).max()

    def search_block(block: pa.RecordBatch) -> pa.RecordBatch:
        """Return the shard's top matches for a query block, fully scoring only those matches."""
        queries = np.floor(to_padded_matrix(block["vector"], n_dims))[:, :n_dims]
        # Use doubles if they represent every sum exactly; otherwise fall back to Python integers.
        fits_double = max(max_abs, np.abs(queries).max()) <= math.isqrt(2**52 // n_dims)
        to_exact = np.asarray if fits_double else _as_integers
        # Fetch one extra candidate when self-matches will be filtered out.
        query_indices, match_indices, _ = sorted_lists.top_k(
            to_exact(queries), k + exclude_own_id
        )
        scores = (
            to_exact(queries[query_indices]) * to_exact(candidates[match_indices])
        ).sum(axis=1)
        clipped = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        query_ids = block["vec_id"].to_numpy()[query_indices]
        matches = pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": ids[match_indices],
                "score": pa.array(clipped.astype(np.int64), mask=clipped != scores),
                "magnitude": np.clip(scores, -1e308, 1e308).astype(np.float64),
            }
        )
        return (
            matches.filter(query_ids != ids[match_indices])
            if exclude_own_id
            else matches
        )

    return search_block


def _quantize_vectors(
    df: DataFrame, vec_id: str, vector: str, scale: float
) -> DataFrame:
    scaled = F.transform(
        F.col(vector).cast("array<double>"), lambda value: value * scale
    )
    valid_vectors = filter_valid_vectors(
        df.select(vec_id, scaled.alias(vector)), vec_id, vector
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
