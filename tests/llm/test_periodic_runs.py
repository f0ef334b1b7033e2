"""Tests for periodic run detection against brute-force search. All texts are synthetic."""

import random
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteledger.llm.periodic_runs import find_runs, longest_run, with_periodic_runs
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.samples import make_edge_case_documents, generate_words, table


def brute_force_runs(words, min_repeats=4, min_length=6):
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len(list(group))
            if is_match and group_size + period >= max(
                min_length, min_repeats * period
            ):
                period_by_span.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        (start, length, period) for (start, length), period in period_by_span.items()
    )


class AccessCountingWords(list):
    """A list of words that counts element lookups to measure comparison cost."""

    lookups = 0

    def __getitem__(self, place):
        self.lookups += 1
        return super().__getitem__(place)


nested_repeats = st.recursive(
    st.text("abc", min_size=1, max_size=5),
    lambda children: st.tuples(
        st.lists(children, min_size=1, max_size=3), st.integers(1, 7)
    ).map(
        lambda parts_and_count: ("".join(parts_and_count[0]) * parts_and_count[1])[:900]
    ),
    max_leaves=8,
)


@settings(max_examples=300)
@given(
    st.lists(nested_repeats, max_size=3).map("".join),
    st.integers(3, 5),
    st.integers(1, 9),
)
def test_finds_all_nested_runs(letters, min_repeats, min_length):
    runs = find_runs(letters, min_repeats, min_length)
    assert sorted(runs) == brute_force_runs(letters, min_repeats, min_length)


def test_matches_brute_force_on_short_binary_sequences():
    for letters in product("ab", repeat=13):
        assert sorted(find_runs(letters)) == brute_force_runs(letters)


@pytest.mark.parametrize("min_repeats", [3, 4])
def test_finds_nested_runs_with_minimum_repeats_at_any_offset(min_repeats):
    rng = random.Random(min_repeats)
    for offset in range(260):
        parts = [
            rng.choice(["a", "b", "ab", "aab", "aaaaab"]) * rng.randint(4, 9)
            for _ in "123"
        ]
        letters = "a" * offset + "".join(parts) * min_repeats
        assert sorted(find_runs(letters, min_repeats)) == brute_force_runs(
            letters, min_repeats
        )


def test_runs_are_yielded_lazily():
    words = AccessCountingWords([*"ababababc", *"xy" * 50_000])
    assert next(find_runs(words)) == (0, 8, 2)
    assert words.lookups < 100


@pytest.mark.parametrize(
    ("words", "longest"),
    [
        (["x", *"a" * 300_000], (1, 300_000, 1)),
        ([*"a" * 24_999, "b"] * 8, (0, 200_000, 25_000)),
        (generate_words(random.Random(1), 30_000) * 5, (0, 150_000, 30_000)),
        (random.Random(2).choices("ab", k=9_000) * 9, (0, 81_000, 9_000)),
    ],
)
def test_lookup_count_is_near_linear_on_long_repetitive_texts(words, longest):
    words = AccessCountingWords(words)
    assert max(find_runs(words), key=lambda run: run.length) == longest
    assert words.lookups < 100 * len(words)


def test_collapsing_keeps_first_period_of_each_run(spark):
    expected = {
        "so\tha ha\nha ha ha ha end": "so ha end",
        "ha ha ha ha ha": "ha ha ha ha ha",
        "Ha ha ha ha ha ha": "Ha ha ha ha ha ha",
        "a b a b a b a b a a a a a a c": "a b c",
        "x x x x x x y " * 4: "x y",
        "é é " * 6: "é é",
    }
    result = with_periodic_runs(
        table(spark, [(text,) for text in expected], "text string")
    )
    assert dict(collect_rows(result, "text", "collapsed")) == expected
    assert "Exchange" not in get_physical_plan(result)


def test_longest_run_breaks_ties_by_earliest_start(spark):
    texts = [("z " * 6 + "a b " * 4 + "c " * 8,), ("no run",)]
    result = with_periodic_runs(table(spark, texts, "text string"))
    assert collect_rows(result, longest_run()) == [
        ({"start": 6, "length": 8, "period": 2},),
        (None,),
    ]


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows, docs = make_edge_case_documents(spark)
    docs = docs.withColumns({"runs": F.lit("mine"), "_result": F.lit(7)})
    actual = collect_rows(
        with_periodic_runs(docs), "doc_id", "n_words", "runs", "collapsed", "_result"
    )
    assert [(row[0], row[4]) for row in actual] == [(doc_id, 7) for doc_id, _ in rows]
    assert [row[1:4] for row in actual[:4]] == [(0, [], "")] * 3 + [(1, [], "word")]
    assert actual[8][1:3] == (
        120_000,
        [{"start": 0, "length": 120_000, "period": 9973}],
    )
    assert with_periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="min_repeats"):
        with_periodic_runs(docs, min_repeats=2)
