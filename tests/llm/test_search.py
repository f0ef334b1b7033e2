"""Tests for exact and graph-based nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteledger.llm.exact_search import SortedLists, exact_top_k
from siteledger.llm.graph_search import find_nearest_neighbours, search_graph
from siteledger.llm.neighbour_graph import build_graph
from siteledger.llm.queries import graph_neighbours
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.samples import table

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_VECTORS = [
    (90, None),
    (91, [1, None]),
    (92, [math.nan, 1]),
    (93, [-math.inf, 0]),
    (None, [1]),
]


def integer_product(one, other):
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(one, other))


def cosine(one, other):
    return sum(x * y for x, y in zip(one, other)) / (
        math.hypot(*one) * math.hypot(*other)
    )


def brute_force_neighbours(queries, rows, k, similarity):
    for query_id, query in queries:
        scored = sorted(
            (-similarity(query, v), vec_id) for vec_id, v in rows if vec_id != query_id
        )
        for rank, (score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -score


def recall(matches, expected):
    ground_truth = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(ground_truth & set(collect_rows(matches, "query_id", "vec_id"))) / len(
        ground_truth
    )


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 90),
    st.integers(1, 5),
    st.integers(1, 7),
    st.integers(1, 9),
    st.integers(0),
)
def test_sorted_lists_return_exact_top_k(n, dimensions, k, max_abs, seed):
    values = (
        np.random.default_rng(seed).integers(-max_abs, max_abs + 1, (n + 6, dimensions))
        * 1.0
    )
    queries, candidates = values[:6], values[6:]
    query_indices, top_indices, _ = SortedLists(candidates).top_k(queries, k)
    expected = np.argsort(-(queries @ candidates.T), axis=1, kind="stable")[:, :k]
    assert [sorted(top_indices[query_indices == row]) for row in range(6)] == np.sort(
        expected
    ).tolist()


def test_scan_stops_early_when_top_k_scores_are_well_separated():
    candidates = np.random.default_rng(0).integers(0, 10, (1600, 8)).astype(float)
    candidates[[7, 70, 700]] += 100
    _, top_indices, depths = SortedLists(candidates).top_k(np.ones((1, 8)), 3)
    assert top_indices.tolist() == [7, 70, 700] and depths.max() == 100


def test_sharded_exact_search_handles_ties_and_edge_case_rows(spark):
    grid = np.random.default_rng(1).integers(-2, 3, (40, 3)) / 4
    rows = list(enumerate([*grid.tolist(), [], [0.5], [2.0**22 + 1, 3], [2.0**90]]))
    vectors = table(
        spark, rows + rows[:3] + INVALID_VECTORS, VECTORS_SCHEMA
    ).withColumn("score", F.lit(0))
    matches = exact_top_k(vectors, vectors, 4, shard_rows=16, block_rows=25)
    expected = [
        (*match, score if abs(score) < 2**63 else None)
        for *match, score in brute_force_neighbours(rows, rows, 4, integer_product)
    ]
    assert sorted(collect_rows(matches)) == expected
    assert "Generate" not in get_physical_plan(matches)


def test_graph_search_has_high_recall_for_indexed_and_unseen_queries(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3060, 16)).astype(np.float32)
    points[:1000] = points[0]
    points[1000:1300] = points[1000] + 0.05 * points[1000:1300]
    all_rows = list(enumerate(points.tolist()))
    rows = all_rows[:3000]
    queries = all_rows[:3000:50] + all_rows[3000:]
    graph = build_graph(table(spark, rows, VECTORS_SCHEMA), degree=12)
    assert (graph.rows.count(), graph.n_nodes) == (3000, 2001)
    assert graph.links.agg(F.max(F.size("neighbours"))).first()[0] <= 24

    matches = collect_rows(
        find_nearest_neighbours(
            graph, table(spark, queries, VECTORS_SCHEMA), 5, beam_width=24
        )
    )
    expected = list(brute_force_neighbours(queries, rows, 5, cosine))
    assert sorted(match[:2] for match in matches) == [match[:2] for match in expected]
    hits = {(m[0], m[2]) for m in matches} & {(m[0], m[2]) for m in expected}
    assert len(hits) >= 0.95 * len(expected)
    for query_id, _, vec_id, score in matches:
        assert score == pytest.approx(
            cosine(all_rows[query_id][1], rows[vec_id][1]), abs=1e-14
        )


def test_low_recall_widens_beam_or_falls_back_to_full_scan(spark):
    all_rows = list(
        enumerate(np.random.default_rng(3).normal(size=(450, 32)).astype("f").tolist())
    )
    rows, queries = all_rows[:400], all_rows[390:]
    graph = build_graph(table(spark, rows, VECTORS_SCHEMA), degree=12, min_change=1)
    queries_df = table(spark, queries, VECTORS_SCHEMA)
    expected = list(brute_force_neighbours(queries, rows, 5, cosine))

    widened = search_graph(graph, queries_df, 5, beam_width=12, min_recall=0.97)
    assert widened.beam_width > 12
    assert widened.recall == recall(widened.matches, expected) >= 0.97

    full_scan = search_graph(
        graph, queries_df, 5, beam_width=12, min_recall=0.97, max_beam_width=12
    )
    assert full_scan.beam_width is None
    assert_same_rows(collect_rows(full_scan.matches), expected)


def test_near_duplicates_are_ranked_by_double_precision_cosine(spark, tmp_path):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(10, 64))[rng.integers(10, size=2000)]
    rows = list(
        enumerate((points + 1e-4 * rng.normal(size=points.shape)).astype("f").tolist())
    )
    table(spark, rows, VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = list(brute_force_neighbours(rows[::50], rows, 5, cosine))
    assert {np.float32(match[3]) for match in expected} == {1.0}
    assert recall(graph_neighbours(spark, str(tmp_path)), expected) >= 0.98


def test_graph_search_returns_all_valid_candidates_when_fewer_than_k(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0]), (4, [-1.0, 1.0])]
    vectors = table(
        spark,
        [*rows, rows[0], (5, [0.0, 0.0]), (6, []), *INVALID_VECTORS],
        VECTORS_SCHEMA,
    )
    vectors = vectors.withColumns({"node": F.lit(0), "vector": F.lit("x")})
    matches = find_nearest_neighbours(build_graph(vectors), vectors, 5)
    assert_same_rows(
        collect_rows(matches), brute_force_neighbours(rows, rows, 5, cosine)
    )


def test_empty_input_returns_no_matches(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        collect_rows(exact_top_k(single_row_df, empty_df, 5))
        == collect_rows(exact_top_k(empty_df, single_row_df, 5))
        == []
    )
    graph = build_graph(empty_df)
    assert collect_rows(find_nearest_neighbours(graph, single_row_df, 5)) == []
    assert collect_rows(find_nearest_neighbours(graph, empty_df, 5)) == []
