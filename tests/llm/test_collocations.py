"""Tests for phrase counts (against a naive reference) and phrase scores. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteledger.llm import phrase_counts
from siteledger.llm.collocations import mine_collocations, score_phrases
from siteledger.llm.suffix_sort import Suffixes, find_frequent_prefixes, split_words
from tests.comparison import collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_words, table

DOCS_SCHEMA = "lang string, text string"
COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def reference_ngram_counts(rows, min_count, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[lang, " ".join(words[start : start + size]), size] += 1
    return sorted(
        (*key, n) for key, n in counts.items() if n >= min_count or key[2] == 0
    )


def collect_phrase_scores(spark, counts):
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    scored_df = score_phrases(table(spark, rows, COUNTS_SCHEMA))
    scored_rows = collect_rows(
        scored_df, "phrase", "score", "left_count", "right_count"
    )
    return {phrase: tuple(metrics) for phrase, *metrics in scored_rows}


@given(
    st.lists(
        st.tuples(st.text("abcd", min_size=1, max_size=4), st.integers(1, 4)),
        min_size=1,
    ),
    st.integers(1, 6),
)
def test_frequent_prefix_counts_match_reference(weighted_suffixes, min_count):
    expected = Counter()
    for letters, weight in weighted_suffixes:
        for size in range(len(letters)):
            expected[f"{' '.join(letters[: size + 1])} ".encode()] += weight
    text = "".join(
        f"{letter} " for letters, _ in weighted_suffixes for letter in letters
    ).encode()
    lengths, weights = np.array(
        [(len(letters), weight) for letters, weight in weighted_suffixes]
    ).T
    words = split_words(np.frombuffer(text, np.uint8))
    suffixes = Suffixes(words, np.cumsum(lengths) - lengths, lengths, weights)
    actual = [
        pair
        for phrases, counts in find_frequent_prefixes(suffixes, min_count)
        for pair in zip(phrases.to_pylist(), counts)
    ]
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[1] >= min_count
    )


@pytest.mark.parametrize("group_bytes", [8 << 20, 20_000])
def test_counts_are_exact_regardless_of_suffix_partitioning(spark, group_bytes):
    rng = random.Random(5)
    separators = [
        *[" "] * 9,
        "\t",
        "  ",
        ", ",
        ".",
        "\x0b",
        "\r\n",
        " ",
        " É ",
        " é ",
        " W1 ",
    ]
    rows = [("en", text) for text in EDGE_CASE_TEXTS] + [
        ("xx", "?!"),
        ("en", "la " * 5000),
    ] * 2
    for lang in ["en", "de", None, "und", ""] * 12:
        rows.append(
            (
                lang,
                "".join(
                    word + rng.choice(separators) for word in generate_words(rng, 400)
                ),
            )
        )
    docs = table(spark, rows, DOCS_SCHEMA).withColumns(
        {"route": F.lit("mine"), "count": F.lit(1)}
    )
    actual = phrase_counts.count_frequent_phrases(docs, 3, 4, group_bytes)
    assert sorted(collect_rows(actual)) == reference_ngram_counts(rows, 3, 4)


def test_skewed_bigram_prefix_is_split_across_groups(spark, monkeypatch):
    rows = [
        ("en", " ".join(f"of the x{doc}y{n}" for n in range(200))) for doc in range(100)
    ]
    captured_dfs = []
    original_map_batches = phrase_counts.map_batches

    def spy_map_batches(*args):
        captured_dfs.append(original_map_batches(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(phrase_counts, "map_batches", spy_map_batches)
    actual = phrase_counts.count_frequent_phrases(
        table(spark, rows, DOCS_SCHEMA), 30, 4, group_bytes=10_000
    )
    assert sorted(collect_rows(actual)) == reference_ngram_counts(rows, 30, 4)
    group_sizes = (
        captured_dfs[-1]
        .groupBy("lead", "route")
        .agg(F.sum(F.size("weights")).alias("n"))
    )
    assert group_sizes.agg(F.max("n")).first()[0] < 60_000 / 50


def test_counts_all_phrases_in_large_document(spark):
    n = 500_000
    docs = table(spark, [("en", "Concrete pump, concrete. " * n)], DOCS_SCHEMA)
    actual = dict(
        collect_rows(
            phrase_counts.count_frequent_phrases(docs, 30, 4), "phrase", "count"
        )
    )
    assert actual == {"": 3 * n, "concrete": 2 * n, "pump": n, "concrete pump": n}


def test_counts_phrases_across_chunk_boundaries_in_large_segment(spark):
    n = 700_000
    docs = table(spark, [("en", "tower crane hire " * n)], DOCS_SCHEMA)
    actual = dict(
        collect_rows(
            phrase_counts.count_frequent_phrases(docs, 30, 4), "phrase", "count"
        )
    )
    inner_phrases = [
        "tower",
        "crane",
        "hire",
        "tower crane",
        "crane hire",
        "tower crane hire",
    ]
    spanning_phrases = [
        "hire tower",
        "crane hire tower",
        "hire tower crane",
        "tower crane hire tower",
    ]
    spanning_phrases += ["crane hire tower crane", "hire tower crane hire"]
    assert actual == {"": 3 * n} | dict.fromkeys(inner_phrases, n) | dict.fromkeys(
        spanning_phrases, n - 1
    )


@given(st.text("abÉ   \t.\n", max_size=80), st.integers(1, 4), st.integers(1, 12))
def test_chunks_of_any_size_cover_each_suffix_exactly_once(text, max_words, chunk_size):
    data = np.frombuffer(f"{text}\n".encode(), np.uint8)
    actual = []
    for chunk, owned_bytes in phrase_counts._split_into_chunks(
        data, max_words, chunk_size
    ):
        _, words, _, suffix_lengths = phrase_counts._tokenize_chunk(
            "en", chunk, owned_bytes
        )
        assert len(words) <= chunk_size + max_words
        actual += [
            words[i : i + min(n, max_words)].to_pylist()
            for i, n in enumerate(suffix_lengths)
            if n
        ]
    segments = [re.findall(r"\S+", segment) for segment in re.split("[.\n]", text)]
    suffixes = [
        words[i : i + max_words] for words in segments for i in range(len(words))
    ]
    assert actual == [[f"{word} ".encode() for word in suffix] for suffix in suffixes]


def test_score_uses_weakest_split_and_prefers_first_on_rounded_tie(spark):
    counts = {
        "a": 3_000_000_001,
        "b": 10**10,
        "c": 3_000_000_000,
        "a b": 9000,
        "b c": 9000,
    }
    assert collect_phrase_scores(spark, counts | {"a b c": 6000})["a b c"] == (
        3,
        3_000_000_001,
        9000,
    )
    assert collect_phrase_scores(spark, counts | {"a": 10**4, "a b c": 6000})[
        "a b c"
    ] == (3, 9000, 3_000_000_000)


def test_scores_are_exact_beyond_64_bits(spark):
    int64_max = 2**63 - 1
    actual = collect_phrase_scores(
        spark, {"a": int64_max, "b": int64_max, "a b": int64_max - 1, "b a": int64_max}
    )
    assert actual == {
        "a b": (999_999, int64_max, int64_max),
        "b a": (1_000_000, int64_max, int64_max),
    }


def test_drops_fragment_even_if_containing_phrase_is_dropped(spark):
    counts = dict.fromkeys("abcd", 500) | {"a b": 100, "b c": 101, "c d": 81}
    counts |= {"a b c": 80, "b c d": 64, "a b c d": 64}
    assert set(collect_phrase_scores(spark, counts)) == {"b c", "c d", "a b c d"}


def test_ranks_phrases_per_language_by_score_then_count_then_bytes(spark):
    text = (
        "z z1. \U0001f600 x. Ａ y. " * 2 + "most often. " * 3 + "weak one. weak. " * 9
    )
    docs = table(spark, [("en", text), (None, "New York, new york")], DOCS_SCHEMA)
    actual = mine_collocations(docs, top=4, min_count=2)
    assert sorted(collect_rows(actual, "lang", "rank", "phrase", "lang_words")) == [
        ("en", 1, "most often", 45),
        ("en", 2, "z z1", 45),
        ("en", 3, "Ａ y", 45),
        ("en", 4, "\U0001f600 x", 45),
        ("und", 1, "new york", 4),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "")]])
def test_empty_input_returns_no_phrases(spark, rows):
    assert mine_collocations(table(spark, rows, DOCS_SCHEMA)).count() == 0
