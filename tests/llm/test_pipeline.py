"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from siteledger.llm.queries import BYTE_TOKENIZER
from siteledger.plans.scratch import materialize
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    library_tokenizer,
    generate_words,
    table,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def write_tables(spark, data_dir, docs, labels):
    table(spark, docs, DOCS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    rng = random.Random(6)
    toxic_ids = set(range(0, 300, 10))
    rows = []
    for doc_id in range(300):
        # "grök" is an insult made up for the test.
        words = generate_words(rng, 80) + ["grök"] * 3 * (doc_id in toxic_ids)
        rows.append(
            (
                doc_id,
                " ".join(rng.sample(words, len(words))),
                ["a", "b", None][doc_id % 3],
            )
        )
    duplicates = [(300, rows[1][1].upper(), "a"), rows[2], (302, "", "a")]
    rows += [
        (301, None, "a"),
        (None, "a row without an id", "a"),
        (303, EDGE_CASE_TEXTS[-2], "a"),
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(200)]
    data_dir = write_tables(spark, tmp_path, rows + duplicates, labels)

    docs = table(spark, rows + duplicates, DOCS_SCHEMA).withColumns(
        {
            name: F.lit("mine")
            for name in ("toxicity", "fingerprint", "mix", "size", "n_tokens")
        }
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, mixed, encoded = (
        Counter(doc_id for (doc_id,) in collect_rows(result, "doc_id"))
        for result in results
    )
    assert raw - non_toxic == Counter(toxic_ids)
    assert non_toxic - deduplicated == Counter([300, 2, 302])
    assert {mixed[doc_id] for doc_id in deduplicated} == {0, 1, 2} and set(
        mixed
    ) <= set(deduplicated)
    assert encoded == mixed
    texts = {row[0]: row[1] for row in rows}
    tokenizer = library_tokenizer(BYTE_TOKENIZER)
    for doc_id, token_ids in collect_rows(results[-1], "doc_id", "token_ids"):
        assert token_ids == reference_token_ids(tokenizer, texts[doc_id])


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])))
        == []
    )


def test_deduplication_does_not_broadcast_fingerprint_keys(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "siteledger.llm.simhash.materialize", capture_plan_and_materialize
    )
    docs = table(
        spark, [(1, "a b c", "x"), (2, "a b c", "x"), (3, "d e f", "x")], DOCS_SCHEMA
    )
    deduplicated = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert sorted(collect_rows(deduplicated, "doc_id")) == [(1,), (3,)]
    (keys_plan,) = [plan for plan in plans if "with_keys" in plan]
    assert "Broadcast" not in keys_plan
