"""Tests for source targets and Pareto sampling against reference implementations."""

import random
import re
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from siteledger.llm.mixing import assign_cyclic_weights, mix_sources, repeat_copies
from siteledger.llm.queries import read_table, source_mix
from tests.comparison import collect_rows
from tests.llm.samples import table

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, total_share, max_copies):
    targets, budget = {}, total_share * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        shares = {
            source: budget * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        capped = {
            s: max_copies * sizes[s]
            for s in pending
            if shares[s] > max_copies * sizes[s]
        }
        targets |= capped or shares
        budget -= sum(capped.values())
    return targets


def uniform(doc_id, draw, seed=0):
    """Return a deterministic uniform value in (0, 1) for a document and draw."""

    def spark_xxhash64(*values):
        # Spark's xxhash64 uses the hash of each argument as the seed for the next.
        state = 42
        for value in values:
            state = xxhash.xxh64_intdigest(value, state)
        return state

    doc_hash = spark_xxhash64(struct.pack("<i", seed), struct.pack("<q", doc_id))
    return (
        (spark_xxhash64(struct.pack("<Q", doc_hash), struct.pack("<i", draw)) >> 12)
        + 0.5
    ) / 2**52


def test_source_mix_approximates_targets_on_sample_data(spark, sample_dir):
    docs = collect_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "source", "text"
    )
    sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for doc_id, _, text in docs
    }
    source_by_id = {row[0]: row[1] for row in docs}
    totals = Counter()
    sampled_sizes = Counter()
    for doc_id, size in sizes.items():
        totals[source_by_id[doc_id]] += size
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(totals))}
    targets = reference_targets(totals, weights, 1.5, 2)

    result = collect_rows(source_mix(spark, sample_dir))
    assert sorted(row[0] for row in result) == sorted(sizes)
    for doc_id, size, source_size, target, sampled_size in result:
        source = source_by_id[doc_id]
        assert (size, source_size) == (sizes[doc_id], totals[source])
        assert target == pytest.approx(targets[source], rel=1e-12)
        assert (
            sampled_size in (0, size, 2 * size)
            and sampled_size >= target // source_size * size
        )
        sampled_sizes[source] += sampled_size
    assert sampled_sizes == pytest.approx(targets, rel=0.03)


def test_sampling_selects_first_rows_in_pareto_order(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, "hot", rng.randint(1, 500), rng.choice([1, 2, 4]))
        for doc_id in range(2000)
    ]
    docs = table(
        spark, rows, "doc_id bigint, source string, size int, worth int"
    ).repartition(5)
    weights = table(spark, [("hot", 1.0)], WEIGHTS_SCHEMA)
    mixed = mix_sources(
        docs, weights, F.col("size"), 1.3, 2, F.col("worth"), draws=3, bin_rows=50
    )

    target_size = 0.3 * sum(size for _, _, size, _ in rows)
    scale = target_size / sum(size * doc_weight for _, _, size, doc_weight in rows)
    n = round(sum(scale * doc_weight for *_, doc_weight in rows))

    def odds(probability):
        return probability / (1 - probability)

    def sample(draw):
        return sorted(
            rows, key=lambda row: odds(uniform(row[0], draw)) / odds(scale * row[3])
        )[:n]

    best_sample = min(
        map(sample, (1, 2, 3)),
        key=lambda s: abs(target_size - sum(row[2] for row in s)),
    )
    sampled_ids = {row[0] for row in best_sample}
    expected = {doc_id: 1 + (doc_id in sampled_ids) for doc_id, *_ in rows}
    assert dict(collect_rows(mixed, "doc_id", "mix.copies")) == expected
    counts_by_weight = Counter(doc_weight for *_, doc_weight in best_sample)
    assert 3 < counts_by_weight[4] / counts_by_weight[1] < 5.5


def test_oversized_documents_are_handled_before_computing_sample_size(spark):
    small_sizes = [100] * 1000
    sizes = {
        "overshoots": [*small_sizes, 100_000],
        "is needed": [*small_sizes, 100_000],
        "either way": [*small_sizes, 40_000, 30_000, 30_000],
        "nearest miss": [*small_sizes[:100], 190_000],
    }
    targets = {"overshoots": 295_000, "is needed": 330_000, "either way": 90_000}
    targets["nearest miss"] = 185_000
    rows = [(source, size) for source in sizes for size in sizes[source]]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = table(spark, rows_with_ids, "doc_id bigint, source string, size int")
    weights = table(
        spark, [(source, float(t)) for source, t in targets.items()], WEIGHTS_SCHEMA
    )
    mixed = mix_sources(docs, weights, F.col("size"), sum(targets.values()) / 800_000)
    sampled_sizes = dict(
        collect_rows(
            mixed.groupBy("source").agg(F.sum(F.col("mix.copies") * F.col("size")))
        )
    )
    assert sampled_sizes == targets | {"nearest miss": 190_000}


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], "doc_id bigint, source string, size int")
    assert (
        mix_sources(docs, table(spark, [], WEIGHTS_SCHEMA), F.col("size")).count() == 0
    )


def test_handles_edge_case_rows_and_sources(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", None),
        (2, None, 5),
        (3, "empty", 0),
    ]
    rows += [(4, "unlisted", 15), *((10 + i, "b", 1) for i in range(60))]
    docs = table(spark, rows, "doc_id bigint, source string, size int").withColumns(
        {name: F.lit("mine") for name in ("mix", "_unit", "design", "last", "weight")}
    )
    high_weights = [(source, 9.0) for source in ("a", None, "empty", "absent")]
    weights = table(spark, [*high_weights, ("b", 1.0)], WEIGHTS_SCHEMA)
    mixed = mix_sources(
        docs, weights, F.col("size"), total_share=0.8, result="decision"
    )
    copies, targets = defaultdict(list), {}
    for source, decision in collect_rows(mixed, "source", "decision"):
        copies[source].append(decision["copies"])
        targets[source] = decision["target"]
    assert targets == {"a": 40, None: 10, "empty": 0, "unlisted": 0, "b": 30}
    assert sorted(copies.pop("b")) == [0] * 30 + [1] * 30
    assert copies == {"a": [2, 2, 2], None: [2], "empty": [0], "unlisted": [0]}
    resampled = repeat_copies(mixed, "decision")
    assert resampled.columns == docs.columns and resampled.count() == 38


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = table(
        spark, [("b",), (None,), ("B",), ("é",), ("b",), ("",)], "source string"
    )
    weights = dict(collect_rows(assign_cyclic_weights(docs, (5, 2, 1))))
    assert weights == {"": 5, "B": 2, "b": 1, "é": 5, None: 2}
