"""Tests for the set-containment join and the precedent lookup built on it."""

import random

import pytest
from pyspark.sql.types import ArrayType, StructType

from siteledger import Level, Tables
from siteledger.analytics.precedents import (
    find_day_set_precedents,
    summarise_site_day_sets,
)
from siteledger.functions.arrays import is_subset
from siteledger.model import BIGINT, schema
from siteledger.plans.containment import (
    find_containment_candidates,
    count_supersets,
    containment_join,
)
from siteledger.sources.tables import create_local_dataframe
from tests.builders import fact, jan, view
from tests.comparison import collect_rows

SETS_SCHEMA = schema(key=BIGINT, items=ArrayType(BIGINT))


@pytest.mark.parametrize(("prefix_length", "broadcast_bytes"), [(1, "10m"), (3, "-1")])
def test_containment_join_matches_brute_force(
    spark, settings, prefix_length, broadcast_bytes
):
    rng = random.Random(0)

    def make_random_sets(size_limit):
        sizes = rng.choices(range(size_limit), k=150)
        return [{int(30 ** rng.random()) for _ in range(size)} for size in sizes]

    subsets = make_random_sets(7) + [{1, 99}]
    supersets = make_random_sets(14) + [set(range(30))]
    tables = (
        create_local_dataframe(spark, enumerate(map(list, sets)), SETS_SCHEMA)
        for sets in (subsets, supersets)
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        actual = sorted(collect_rows(containment_join(*tables, prefix_length)))
    assert actual == [
        (subset_key, superset_key)
        for subset_key, subset in enumerate(subsets)
        for superset_key, superset in enumerate(supersets)
        if subset and subset <= superset
    ]


def test_self_join_candidate_count_is_below_twice_match_count(spark, large_dir):
    site_day_sets = summarise_site_day_sets(
        Tables.from_parquet(spark, large_dir).works_names_mv
    )
    sets = site_day_sets.select("set", "works").distinct()
    candidates = find_containment_candidates(sets, sets, prefix_length=3)
    counts = dict(
        collect_rows(candidates.groupBy(is_subset("unchecked", "rest")).count())
    )
    assert 0 < counts[False] < counts[True]


def test_precedents_exclude_same_site(spark):
    days = {
        (1, 1): "ab",
        (1, 2): "ab",
        (2, 1): "abc",
        (2, 2): "ab",
        (3, 1): "a",
        (9, 1): "ab",
    }
    history = [
        fact(site, day, item) for (site, day), items in days.items() for item in items
    ]
    plan = [
        fact(9, 5, "b"),
        fact(9, 5, "a"),
        fact(9, 6, "z"),
        fact(8, 7, "c"),
        fact(8, 9, "c"),
    ]
    result = find_day_set_precedents(
        view(spark, plan), view(spark, history * 2), Level.GRANULARY
    )
    assert sorted(collect_rows(result)) == [
        (8, jan(7), ["c"], 2, 1, 1, 0),
        (9, jan(5), ["a", "b"], 1, 4, 2, 3),
        (9, jan(6), ["z"], 1, 0, 0, 0),
    ]


def test_superset_counts_across_blocks_match_brute_force(spark):
    rng = random.Random(1)

    def make_random_set_rows(max_size):
        sets = ({int(20 ** rng.random()) for _ in range(max_size)} for _ in range(120))
        set_owner_pairs = sorted(
            {(tuple(sorted(items)), rng.randrange(12)) for items in sets}
        )
        return [
            (str(items), owner, list(items), 1 + owner % 3)
            for items, owner in set_owner_pairs
        ]

    supersets = [
        *make_random_set_rows(2),
        *[row for row in make_random_set_rows(9) if len(row[2]) > 2],
    ]
    subsets = [*make_random_set_rows(3), ("unknown", 1, [1, 99], 1)]
    expected = []
    known_items = {item for row in supersets for item in row[2]}
    for key, owner, items, _ in subsets:
        matches = [
            row for row in supersets if row[1] != owner and set(items) <= set(row[2])
        ]
        weight = sum(row[3] for row in matches)
        exact_weight = sum(row[3] for row in matches if row[0] == key)
        if set(items) <= known_items:
            expected.append(
                (key, owner, weight, len({row[1] for row in matches}), exact_weight)
            )
    input_schema = StructType.fromDDL(
        "set string, owner bigint, items array<bigint>, weight bigint"
    )
    tables = (
        create_local_dataframe(spark, rows, input_schema)
        for rows in (subsets, supersets)
    )
    assert sorted(collect_rows(count_supersets(*tables, block_size=4))) == sorted(
        expected
    )
