"""Tests for SimHash grouping and its Golay join keys against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from siteledger.llm.golay import (
    decode,
    compute_fuzzy_join_keys,
    find_nearby_codeword_indices,
)
from siteledger.llm.queries import read_table, simhash_groups
from siteledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_edges,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_words, table


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(left, right, max_distance=3):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "two WORDS", "a b c d", "É\x1cé\xa0x"], ids=range(12)
)
def test_fingerprint_matches_reference(text):
    assert fingerprint((text or "").encode(), 3) % 2**64 == reference_fingerprint(text)


def test_golay_code_corrects_three_errors_and_returns_one_or_six_indices():
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(23), 3)]
    )
    assert set(decode(errors)) == {0} and set(decode(errors ^ 2**23 - 1)) == {4095}
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    assert set((find_nearby_codeword_indices(words) >= 0).sum(axis=1)) == {1, 6}


@pytest.mark.parametrize("centre", [0, -1, 0x5DEECE66D1234567])
def test_fingerprints_within_three_bits_share_a_join_key(centre):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    row_indices, keys = compute_fuzzy_join_keys(
        np.array(flip_masks, np.uint64).view(np.int64) ^ centre
    )
    assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        flip_masks
    )


def test_unrelated_fingerprints_rarely_share_join_keys():
    _, keys = compute_fuzzy_join_keys(
        np.random.default_rng(2).integers(-(2**63), 2**63, 5000)
    )
    assert len(keys) - len(set(keys)) < 20


def test_splitting_skewed_keys_preserves_connected_components(spark):
    rng = random.Random(3)
    fingerprints = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), 4))
        for _ in range(300)
    }
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_rows(
        find_near_duplicate_edges(fingerprints_df, max_distance=2, slice_size=4)
    )
    expected = reference_components(
        fingerprints,
        (p for p in combinations(fingerprints, 2) if is_within_hamming_distance(*p, 2)),
    )
    assert reference_components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)
    with pytest.raises(ValueError):
        find_near_duplicate_edges(fingerprints_df, max_distance=4)


def test_groups_match_brute_force_on_sample_data(spark, sample_dir, tmp_path):
    texts = collect_rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    # Successively longer prefixes form a chain of near-duplicates with dissimilar endpoints.
    words = generate_words(random.Random(7), 3000)
    texts += [(-length, " ".join(words[:length])) for length in range(2000, 3000, 10)]
    table(spark, texts, "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    groups = reference_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(collect_rows(simhash_groups(spark, str(tmp_path))), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (
        " ".join(generate_words(random.Random(n), 3000)) for n in range(4)
    )
    assert is_within_hamming_distance(
        reference_fingerprint(text_a), reference_fingerprint(text_a + " more")
    )
    unique_rows = [
        (1, text_a + " more"),
        (3, text_b),
        (3, text_c),
        (None, text_d),
        (5, None),
    ]
    duplicate_rows = [
        (2, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_d),
        (6, ""),
        (7, " \n"),
    ]
    docs = table(
        spark, duplicate_rows + unique_rows, "doc_id bigint, text string"
    ).select(
        "*",
        F.lit(1).alias("fingerprint"),
        F.lit(2).alias("_KEY"),
        F.create_map().alias("a.b"),
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert (
        len(re.findall(r"\) Exchange\nInput .*text#", get_physical_plan(result))) == 1
    )
    assert_same_rows(
        collect_rows(result, *docs.columns[:4]), [(*row, 1, 2) for row in unique_rows]
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    docs = table(
        spark, [(2, "a b c"), (1, "A B C"), (3, "x y z")], "doc_id bigint, text string"
    )
    result = drop_near_duplicates(docs)
    assert ") Exchange" not in get_physical_plan(result)
    assert sorted(collect_rows(result)) == [(1, "A B C"), (3, "x y z")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_slices_are_not_broadcast_even_when_files_are_small(spark):
    edges = find_near_duplicate_edges(
        table(spark, [(0,), (7,), (-1,)], "fingerprint bigint")
    )
    assert {tuple(edge) for edge in edges.collect()} == {(7, 0)}
    assert "Broadcast" not in get_physical_plan(edges)
