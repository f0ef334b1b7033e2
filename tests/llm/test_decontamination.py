"""Check the positional index against a brute-force scan. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from siteledger.llm.decontamination import measure_contamination, drop_contaminated
from siteledger.llm.positional_index import find_phrases, read_index, write_index
from tests.comparison import collect_rows, collect_scan_metrics
from tests.llm.samples import EDGE_CASE_TEXTS, generate_words, table

DOCS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(docs, items, window_words):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_words]), set()
            ).add(item_id)
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(hit_positions)
        ), tuple(sorted(matched_item_ids))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(3)
    passages = [generate_words(rng, 25) for _ in range(4)]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        items[0],
        (10, items[1][1].upper()),
        (None, "no ID"),
        (11, None),
        (12, " ?! "),
    ]
    items += [
        (13, "word"),
        (14, "ΟΔΟΣ 東京"),
        (15, "οδος"),
        (16, "ha " * 12),
        (17, "w7 w8 unseen"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 9,
        "Ha, " * 15,
        ", ".join(passages[1] * 2).title(),
    ]
    for _ in range(60):
        start = rng.randrange(16)
        leaked = rng.choice(passages)[start : start + rng.randint(8, 14)]
        texts.append(
            " ".join(
                generate_words(rng, rng.randrange(20))
                + leaked
                + generate_words(rng, 5)
                + leaked[:10]
            )
        )
    rows = [*enumerate(texts), (3, "word"), (3, "another text"), (None, "no id")]
    docs = table(spark, rows, DOCS).withColumns(
        {"doc": F.lit("mine"), "term": F.lit(1)}
    )
    folder = str(tmp_path_factory.mktemp("index") / "postings")
    write_index(docs, folder)
    return rows, items, docs, read_index(spark, folder)


@pytest.mark.parametrize("window_words, listed_terms", [(10, 128), (10, 0), (2, 128)])
def test_contamination_matches_brute_force_scan(
    spark, corpus, monkeypatch, window_words, listed_terms
):
    monkeypatch.setattr("siteledger.llm.positional_index._LISTED_TERMS", listed_terms)
    rows, items, _, index = corpus
    benchmark = table(spark, items, ITEMS).withColumn("terms", F.lit("mine"))
    actual = Counter()
    for *counts, spans, item_ids in collect_rows(
        measure_contamination(index, benchmark, window_words)
    ):
        assert all(
            span["stop"] < next_span["start"]
            for span, next_span in zip(spans, spans[1:])
        )
        hit_positions = tuple(
            pos for span in spans for pos in range(span["start"], span["stop"])
        )
        actual[*counts, hit_positions, tuple(item_ids)] += 1
    assert actual == Counter(reference_contamination(rows, items, window_words))
    assert 30 < sum(n_hit > 0 for _, _, n_hit, _, _ in actual) < len(rows) - 5


def test_proximity_search_returns_shortest_span_around_rarest_term(spark, tmp_path):
    rng, slop = random.Random(4), 2
    texts = [rng.choices("abcde", [9, 7, 5, 3, 2], k=30) for _ in range(12)]
    phrases = list(
        enumerate(rng.choices("abcde", k=rng.randint(1, 5)) for _ in range(25))
    )
    term_counts = Counter(word for words in texts for word in words)
    expected = {}
    for phrase_id, terms in phrases:
        rarest_idx = min(range(len(terms)), key=lambda i: term_counts[terms[i]])
        for doc_id, words in enumerate(texts):
            for start in range(len(words)):
                window = range(start, min(start + len(terms) + slop, len(words)))
                for positions in combinations(window, len(terms)):
                    if [words[pos] for pos in positions] == terms:
                        spans = expected.setdefault(
                            (phrase_id, doc_id, positions[rarest_idx]), []
                        )
                        spans.append(
                            (
                                positions[-1] - positions[0],
                                positions[0],
                                positions[-1] + 1,
                            )
                        )

    docs = table(spark, list(enumerate(map(" ".join, texts))), DOCS)
    index = write_index(docs, str(tmp_path / "index"))
    queries = table(
        spark, [*phrases, (98, []), (99, None)], "phrase bigint, terms array<string>"
    )
    matches = find_phrases(index, queries, slop).join(index.documents, "doc")
    assert sorted(collect_rows(matches, "phrase", "doc_id", "start", "stop")) == sorted(
        (phrase_id, doc_id, *min(spans)[1:])
        for (phrase_id, doc_id, _), spans in expected.items()
    )


def test_single_phrase_lookup_skips_unrelated_pages(spark, tmp_path):
    n_docs, n_words, vocab_size = 2000, 1000, 50_000
    first_word = F.col("id") * n_words % vocab_size
    text = F.concat_ws(
        " ", F.sequence(first_word, first_word + n_words - 1).cast("array<string>")
    )
    docs = (
        spark.range(n_docs, numPartitions=1).select("id", text).toDF("doc_id", "text")
    )
    index = write_index(docs, str(tmp_path / "index"))
    terms = list(map(str, range(3005, 3017)))
    queries = table(spark, [(1, terms)], "phrase bigint, terms array<string>")
    matches = find_phrases(index, queries)
    assert 0 < collect_scan_metrics(matches).rows < n_docs * n_words / 6
    assert sorted(
        collect_rows(matches.join(index.documents, "doc"), "doc_id", "start", "stop")
    ) == [(doc_id, 5, 17) for doc_id in range(3, n_docs, vocab_size // n_words)]


@pytest.mark.parametrize("listed_terms", [128, 0])
def test_distinguishes_terms_with_hash_collision(
    spark, tmp_path, monkeypatch, listed_terms
):
    monkeypatch.setattr("siteledger.llm.positional_index._LISTED_TERMS", listed_terms)
    words = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("word"))
    words_by_hash = words.groupBy(F.hash("word")).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = words_by_hash.where(F.size("words") == 2).first().words
    texts = [f"a {word_a} b c", f"a {word_b} b c", word_a, f"x y {word_b}"]
    index = write_index(
        table(spark, list(enumerate(texts)), DOCS), str(tmp_path / "index")
    )
    phrases = [
        (1, ["a", word_a, "b"]),
        (2, [word_b]),
        (3, ["x", "y", word_a]),
        (4, ["c", ""]),
    ]
    matches = find_phrases(
        index, table(spark, phrases, "phrase bigint, terms array<string>")
    )
    positions = collect_rows(
        matches.join(index.documents, "doc"), "phrase", "doc_id", "start"
    )
    assert sorted(positions) == [(1, 0, 0), (2, 1, 1), (2, 3, 2)]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = table(spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], DOCS)
    hit_counts = [(1, 9, 0), (2, 100, 10), (3, 20, 10), (None, 10, 10)]
    report = table(spark, hit_counts, "doc_id bigint, n_words bigint, n_hit bigint")
    assert collect_rows(drop_contaminated(docs, report)) == [(1, "a"), (1, "a")]
    assert sorted(collect_rows(drop_contaminated(docs, report, 0.1), "doc_id")) == [
        (1,),
        (1,),
        (2,),
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark, corpus, tmp_path):
    rows, items, docs, index = corpus
    report = measure_contamination(index, table(spark, [], ITEMS))
    assert collect_rows(report, "n_hit", "spans", "item_ids") == [(0, [], [])] * len(
        rows
    )
    empty_index = write_index(docs.limit(0), str(tmp_path / "index"))
    assert measure_contamination(empty_index, table(spark, items, ITEMS)).count() == 0
