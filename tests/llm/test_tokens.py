"""Tests for token counts, BPE and token files against the tokenizers library."""

import json
import tracemalloc
from functools import cache
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siteledger.llm import queries, token_counts
from siteledger.llm.bpe import BytePairCodec, decode_ids, encode_texts, merge_symbols
from siteledger.llm.pretokens import PieceCache
from siteledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, read_table
from siteledger.llm.tasks import slice_by_bytes
from siteledger.llm.token_counts import LengthTable, count_tokens, build_length_table
from siteledger.llm.token_files import TokenSequences, read_documents, write_token_files
from siteledger.llm.vocabulary import Vocabulary
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.samples import (
    reference_token_ids,
    library_tokenizer,
    make_edge_case_documents,
    table,
    edge_case_batches,
)

vocabulary = cache(Vocabulary.load)
tokenizer = cache(library_tokenizer)


@cache
def codec():
    return BytePairCodec(vocabulary(BYTE_TOKENIZER))


def unpacked(value):
    return np.frombuffer(value, "<u4").tolist()


@settings(deadline=None, max_examples=150)
@given(edge_case_batches)
def test_batch_encoding_matches_reference_tokenizer(texts):
    batch = pa.array(texts, pa.string())
    encoders = [(BYTE_TOKENIZER, codec())]
    encoders += [(name, vocabulary(name)) for name in (BYTE_TOKENIZER, WORD_TOKENIZER)]
    for name, encoder in encoders:
        expected = [reference_token_ids(tokenizer(name), text) for text in texts]
        assert list(map(unpacked, encoder.encode(batch).to_pylist())) == expected
    assert codec().decode(codec().encode(batch)).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decoding_matches_reference_tokenizer(ids):
    decoded = codec().decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [
        tokenizer(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
    ]


@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True, max_size=30),
)
def test_tree_based_merge_matches_linear_scan(symbols, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merged_ids = [3 + rank % 4 for rank in range(len(pairs))]
    expected = list(symbols)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(expected, expected[1:])) if p in ranks
    ]:
        rank, position = min(candidates)
        expected[position : position + 2] = [merged_ids[rank]]
    assert merge_symbols(symbols, ranks, merged_ids) == expected


def test_long_pretoken_peak_memory_is_under_40_bytes_per_input_byte():
    n = 1 << 16
    symbols = [0] * n
    ranks = {(symbol, symbol): symbol for symbol in range(3)}
    tracemalloc.start()
    ids = merge_symbols(symbols, ranks, [1, 2, 3])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.tolist() == [3] * (n // 8) and peak < 40 * n


@given(
    st.sets(st.binary(min_size=1, max_size=15)),
    st.lists(st.binary(min_size=1, max_size=20)),
)
def test_length_table_returns_stored_length_or_zero(stored_keys, extra_keys):
    lengths = {key: 1 + i % 15 for i, key in enumerate(stored_keys)}
    lookup_keys = [*stored_keys, *extra_keys, *(key + b"\0" for key in stored_keys)]
    length_table = LengthTable(pa.array(list(lengths), pa.binary()), lengths.values())
    actual = length_table.lookup(pa.array(lookup_keys, pa.binary()))
    assert actual.tolist() == [lengths.get(key, 0) for key in lookup_keys]


def test_cache_retains_recently_used_pieces_and_evicts_others():
    cache_misses = []
    piece_cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces) or pieces, generation=2
    )
    for piece in (b"b", b"c", b"d", b"e", b"b"):
        assert piece_cache.get([b"a", piece]) == [b"a", piece]
    assert cache_misses == [b"a", b"b", b"c", b"d", b"e", b"b"]


def test_slice_by_bytes_preserves_order_without_splitting_values():
    values = ["ab", "", "cdefghij", "k", "l", "mnop"]
    chunks = [
        chunk.to_pylist()
        for chunk in slice_by_bytes(pa.array(["skipped", *values])[1:], 4)
    ]
    assert chunks == [["ab", "", "cdefghij"], ["k", "l"], ["mnop"]]


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding():
    definition = json.loads(vocabulary(BYTE_TOKENIZER).definition)
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    custom_vocab = Vocabulary(json.dumps(definition))
    expected = reference_token_ids(
        Tokenizer.from_str(custom_vocab.definition), "a b, a c"
    )
    assert unpacked(custom_vocab.encode(pa.array(["a b, a c"]))[0].as_py()) == expected
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(custom_vocab)


def test_token_counts_are_exact_and_need_no_shuffle(spark):
    rows, docs = make_edge_case_documents(spark)
    docs = docs.withColumns({"n_tokens": F.lit("old"), "_result": F.lit("mine")})
    result = count_tokens(docs, vocabulary(BYTE_TOKENIZER))
    reference_tokenizer = tokenizer(BYTE_TOKENIZER)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(reference_tokenizer, text)),
            "mine",
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(result, "doc_id", "n_bytes", "n_tokens", "_result"), expected
    )
    assert "Exchange" not in get_physical_plan(result)


def test_tree_aggregation_finds_frequent_pretokens(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_FAN_IN", 2)
    rare_word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    docs = spark.range(0, 900, 1, 5).select(
        F.concat(rare_word, F.lit(" zweiäugig the")).alias("text")
    )
    length_table = build_length_table(docs, vocabulary(BYTE_TOKENIZER), capacity=4)
    expected = [len(reference_token_ids(tokenizer(BYTE_TOKENIZER), " zweiäugig")), 1, 0]
    assert (
        length_table.lookup(pa.array([" zweiäugig", " the", " absent"])).tolist()
        == expected
    )
    assert len(length_table) <= 4


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, packed):
    rows, docs = make_edge_case_documents(spark)
    vocab = vocabulary(BYTE_TOKENIZER)
    encoded = encode_texts(docs.withColumn("decoded", F.lit(1)), vocab, packed=packed)
    result = decode_ids(encoded, vocab)
    actual = collect_rows(result, "doc_id", "decoded", "token_ids", "n_tokens")
    assert_same_rows(
        [row[:2] for row in actual], [(doc_id, text or "") for doc_id, text in rows]
    )
    for _, text, ids, n_tokens in actual:
        expected = reference_token_ids(tokenizer(BYTE_TOKENIZER), text)
        assert (unpacked(ids) if packed else ids, n_tokens) == (expected, len(expected))


def test_token_queries_match_reference_tokenizer_on_sample_data(spark, sample_dir):
    counts, digests, index, offset = [], [], [], 0
    docs = read_table(spark, sample_dir, "documents")
    for doc_id, text in sorted(collect_rows(docs, "doc_id", "text")):
        ids = np.array(reference_token_ids(tokenizer(BYTE_TOKENIZER), text), "<u4")
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        hashes = (sha256(content).hexdigest() for content in (ids, text.encode()))
        digests.append((doc_id, len(ids), *hashes))
        ids = np.array(
            [*reference_token_ids(tokenizer(WORD_TOKENIZER), text), 1], "<u4"
        )
        index.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert sorted(collect_rows(queries.token_counts(spark, sample_dir))) == counts
    assert sorted(collect_rows(queries.bpe_round_trip(spark, sample_dir))) == digests
    assert sorted(collect_rows(queries.token_file_index(spark, sample_dir))) == index


def test_null_and_unknown_ids_are_skipped(spark):
    encoded = table(
        spark,
        [(None,), ([],), ([64, None, -1, 1 << 32, 65],)],
        "token_ids array<bigint>",
    )
    decoded = decode_ids(encoded, vocabulary(BYTE_TOKENIZER))
    assert collect_rows(decoded, "decoded") == [("",), ("",), ("ab",)]


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    rows, docs = make_edge_case_documents(spark)
    # The first text contains the end-of-document token; the second exceeds one record batch.
    extra_rows = [(-5, 'say "".'), (4000, "a b " * 600_000)]
    docs = docs.union(table(spark, extra_rows, "doc_id bigint, text string"))
    docs = docs.withColumn("start", F.lit(1))
    manifest = write_token_files(
        docs, vocabulary(WORD_TOKENIZER), str(tmp_path), 1, 100
    )

    encoded = {
        text: reference_token_ids(tokenizer(WORD_TOKENIZER), text)
        for _, text in [*rows, extra_rows[0]]
    }
    encoded[extra_rows[1][1]] = (
        reference_token_ids(tokenizer(WORD_TOKENIZER), "a b") * 600_000
    )
    assert 1 in encoded[extra_rows[0][1]]
    expected, token_stream = [], []
    for doc_id, text in sorted(
        rows + extra_rows, key=lambda row: (row[0] is None, row[0])
    ):
        expected.append(
            (doc_id, len(token_stream), len(encoded[text]) + 1, [*encoded[text], 1])
        )
        token_stream += expected[-1][-1]
    actual = sorted(
        collect_rows(read_documents(spark, str(tmp_path))), key=lambda row: row[1]
    )
    assert [(*row[:3], unpacked(row[3])) for row in actual] == expected

    sequences = TokenSequences(str(tmp_path))
    assert len(sequences) == sum(n for (n,) in collect_rows(manifest, "n_sequences"))
    unpadded_tokens, completed_doc_ids = [], []
    for ids, attention_mask, end_mask, doc_ids in sequences:
        assert len(ids) == len(attention_mask) == 100 and not ids.flags.owndata
        assert end_mask.true_count == len(doc_ids)
        unpadded_tokens += ids[: attention_mask.true_count].tolist()
        completed_doc_ids += doc_ids.to_pylist()
    assert (unpadded_tokens, completed_doc_ids) == (
        token_stream,
        [row[0] for row in expected],
    )
    with pytest.raises(AnalysisException):
        write_token_files(docs, vocabulary(WORD_TOKENIZER), str(tmp_path), 1)


def test_preserves_ids_above_uint16_and_ignores_orphan_files(spark, tmp_path):
    docs = table(spark, [(1, "a")], "doc_id bigint, text string")
    write_token_files(
        docs, vocabulary(BYTE_TOKENIZER), str(tmp_path / "a b"), end_id=70_000
    )
    (tmp_path / "a b/shards/failed-attempt.arrow").write_bytes(b"made up for the test")
    [(_, _, _, ids)] = collect_rows(read_documents(spark, str(tmp_path / "a b")))
    assert unpacked(ids) == [64, 70_000]


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = table(spark, [], "doc_id bigint, text string")
    vocab = vocabulary(BYTE_TOKENIZER)
    assert collect_rows(count_tokens(docs, vocab)) == []
    assert collect_rows(decode_ids(encode_texts(docs, vocab), vocab)) == []
    assert collect_rows(write_token_files(docs, vocab, str(tmp_path), 1)) == []
    assert collect_rows(read_documents(spark, str(tmp_path))) == []
    assert len(TokenSequences(str(tmp_path))) == 0
