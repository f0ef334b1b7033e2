"""Compute exact counts of all frequent phrases in a corpus with a single shuffle.

Every word starts a suffix, which is truncated at the maximum phrase length or at the end of its
text segment. Spark partitions the suffixes by their first word, so that all occurrences of a phrase
land in the same group, and `suffix_sort` counts each group.

A very frequent first word would skew its group. Such a *hot prefix* is pre-aggregated map-side, and
its suffixes are routed by a prefix one word longer, repeating until the prefix is no longer hot.
Hot prefixes are detected from a sample of the texts. Sampling affects only where a phrase is
counted, never its count.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from siteledger.llm.pretokens import as_list
from siteledger.llm.suffix_sort import (
    BLANK,
    Suffixes,
    find_frequent_prefixes,
    join_words,
    split_words,
)
from siteledger.llm.tasks import (
    SLICE_BYTES,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    sanitize_text,
)
from siteledger.llm.vectors import to_list_array
from siteledger.plans.scratch import materialize, release

#: Segment delimiters, which phrases never cross, and the word separators within a segment.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BLANKS = b" \t"

_IS_PIECE_DELIMITER = np.isin(np.arange(256), list(_PIECE_ENDS))
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_LOWERCASE_TABLE[list(_PIECE_ENDS + _BLANKS)] = BLANK

#: Matches all bytes up to the end of the next word, plus the following byte.
_NEXT_WORD = re.compile(b"[%b]*[^%b]*.?" % (2 * (_PIECE_ENDS + _BLANKS,)), re.DOTALL)

#: Bytes of text sampled per group, and the count in the sample at which a prefix is considered
#: hot. In ordinary prose that is about a tenth of a group.
_SAMPLE_BYTES, _CROWDED_IN_SAMPLE = 1 << 15, 500

#: Only the most frequent prefixes are split, which caps their broadcast at 8 MB.
_MAX_HOT_PREFIXES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SUFFIX_BATCH_SCHEMA = "lang string, lead int, route bigint, text binary, lengths array<int>, weights array<int>"
_COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"


class _TokenizedText(NamedTuple):
    """Tokenized texts of one language: words, their hashes and the words left in their segments.

    A word whose ``room`` is 0 starts no suffix in this chunk. It only completes earlier suffixes.
    """

    lang: str
    words: pa.Array
    hashes: np.ndarray
    room: np.ndarray


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    group_bytes: int = 8 << 20,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in a language.

    The result has the columns ``lang``, ``phrase``, ``n_words`` and ``count``.

    Only A-Z is lower-cased. Texts are split into segments at ``.,;:!?`` and line breaks, and
    segments into words at spaces and tabs. A phrase is up to ``max_words`` consecutive words of a
    segment, joined by spaces, and overlapping occurrences all count. The empty phrase holds each
    language's total word count. A task sorts the suffixes of about ``group_bytes`` of text at once.

    A null language becomes "und", and a null or empty text has no words. Long texts are counted in
    full, in chunks of a few megabytes, even if they are a single segment. Duplicate rows are each
    counted. An empty table gives an empty result, and other columns are ignored.
    """
    if min(min_count, max_words, group_bytes) < 1:
        raise ValueError("min_count, max_words and group_bytes must be positive")
    texts = docs.select(
        F.coalesce(F.make_valid_utf8(F.col(lang).cast("string")), F.lit("und")).alias(
            "lang"
        ),
        F.concat(sanitize_text(text), F.lit("\n")).cast("binary").alias("text"),
    )
    n_routes, hot_prefixes = _plan_routes(texts, max_words, group_bytes)
    hot_prefixes_bc = docs.sparkSession.sparkContext.broadcast(hot_prefixes)

    def route_batches(batches):
        for tokenized in _read(batches, max_words):
            yield from _route_suffixes(
                tokenized, hot_prefixes_bc.value, n_routes, max_words
            )

    def count_phrases(group: pa.Table) -> pa.Table:
        return _count_group(group, min_count)

    suffix_batches = map_batches(texts, route_batches, _SUFFIX_BATCH_SCHEMA)
    counts = materialize(
        suffix_batches.groupBy("route", "lang", "lead").applyInArrow(
            count_phrases, _COUNTS_SCHEMA
        )
    )
    is_total = F.col("n_words") == 0
    totals = counts.where(is_total).groupBy("lang", "phrase", "n_words").sum("count")
    return counts.where(~is_total).union(totals)


def _plan_routes(
    texts: DataFrame, max_words: int, group_bytes: int
) -> tuple[int, np.ndarray]:
    """Return the number of routes and the sorted hashes of the hot prefixes."""
    observation = Observation()
    observed_texts = texts.observe(
        observation, F.sum(F.length("text")).alias("n_bytes")
    )
    sample = materialize(
        observed_texts.sample(min(1.0, _SAMPLE_BYTES / group_bytes), seed=0)
    )

    def count_prefixes(batches):
        for tokenized in _read(batches, max_words):
            prefix_hashes = tokenized.hashes
            for lead in range(1, max_words + 1):
                unique_hashes, counts = np.unique(
                    prefix_hashes[tokenized.room >= lead], return_counts=True
                )
                yield pa.record_batch(
                    {"key": unique_hashes.view(np.int64), "n": counts}
                )
                prefix_hashes = _extend_hashes(
                    prefix_hashes, np.roll(tokenized.hashes, -lead)
                )

    hot_prefixes = (
        map_batches(sample, count_prefixes, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= _CROWDED_IN_SAMPLE * min(1.0, group_bytes / _SAMPLE_BYTES))
        .orderBy(F.desc("n"))
        .limit(_MAX_HOT_PREFIXES)
        .toArrow()
    )
    release(sample)
    n_routes = math.ceil((observation.get["n_bytes"] or 1) / group_bytes)
    return n_routes, np.sort(hot_prefixes["key"].to_numpy().view(np.uint64))


def _read(batches, max_words: int) -> Iterator[_TokenizedText]:
    """Tokenize the texts of each language in chunks of a few megabytes."""
    for batch in batches:
        by_lang = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, texts in zip(by_lang["lang"].to_pylist(), by_lang["text_list"]):
            data, _ = flatten_bytes(texts.values)
            for chunk, overlap_start in _split_into_chunks(
                data, max_words, SLICE_BYTES
            ):
                yield _tokenize_chunk(lang, chunk, overlap_start)


def _split_into_chunks(
    data: np.ndarray, max_words: int, size: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Split texts at word boundaries, yielding each chunk and the byte offset of its overlap.

    The overlap repeats the words of the next chunk that are needed to complete the last phrases.
    """
    start = 0
    while start < len(data):
        overlap_end = stop = _NEXT_WORD.match(data, start + size).end()
        for _ in range(max_words - 1):
            overlap_end = _NEXT_WORD.match(data, overlap_end).end()
        yield data[start:overlap_end], stop - start
        start = stop


def _tokenize_chunk(lang: str, data: np.ndarray, overlap_start: int) -> _TokenizedText:
    normalized = _LOWERCASE_TABLE[data]
    in_word = normalized != BLANK
    after_word = np.roll(in_word, 1) & ~in_word
    words = split_words(normalized[in_word | after_word])
    word_ends = np.flatnonzero(after_word)
    segment_ends = np.flatnonzero(_IS_PIECE_DELIMITER[data])
    stops = np.searchsorted(word_ends, np.append(segment_ends, len(data)), "right")
    words_remaining = np.repeat(stops, np.diff(stops, prepend=0)) - np.arange(
        len(words)
    )
    words_remaining[np.searchsorted(word_ends, overlap_start) :] = 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, as_list(encoded.dictionary)), np.uint64
    )
    return _TokenizedText(
        lang, words, hashes[encoded.indices.to_numpy()], words_remaining
    )


def _extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return prefix_hashes * _ODD_MULTIPLIER + word_hashes


def _route_suffixes(
    text: _TokenizedText, hot_prefixes: np.ndarray, n_routes: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Route each suffix by its shortest non-hot prefix, whose length in words is ``lead``.

    A hot prefix is emitted without the words after it, so its repeats merge into a weighted entry.
    """
    starts = np.flatnonzero(text.room)
    prefix_hashes = text.hashes[starts]
    for lead in range(1, max_words + 1):
        if not len(starts):
            return
        words_remaining = text.room[starts]
        is_hot = np.searchsorted(hot_prefixes, prefix_hashes) != np.searchsorted(
            hot_prefixes, prefix_hashes, "right"
        )
        lengths = np.where(is_hot, lead, np.minimum(words_remaining, max_words))
        yield _pack_suffixes(
            text, lead, (prefix_hashes % n_routes).view(np.int64), starts, lengths
        )
        should_extend = is_hot & (words_remaining > lead)
        starts = starts[should_extend]
        prefix_hashes = _extend_hashes(
            prefix_hashes[should_extend], text.hashes[starts + lead]
        )


def _pack_suffixes(
    text: _TokenizedText,
    lead: int,
    routes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per route, holding its distinct suffixes with their lengths and weights."""
    order = pc.sort_indices(routes).to_numpy()
    suffixes = join_words(text.words, starts[order], lengths[order]).dictionary_encode()
    # Dictionary codes follow first appearance, so the distinct suffixes are also sorted by route.
    codes = suffixes.indices.to_numpy()
    first_indices = order[
        np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    ]
    bounds = np.flatnonzero(np.diff(routes[first_indices], prepend=-1, append=-1))
    data, offsets = flatten_bytes(suffixes.dictionary)
    sizes = np.diff(bounds)
    return pa.record_batch(
        {
            "lang": pa.repeat(text.lang, len(sizes)),
            "lead": np.full(len(sizes), lead, np.int32),
            "route": routes[first_indices[bounds[:-1]]],
            "text": unflatten_bytes(data, offsets[bounds]).cast(pa.binary()),
            "lengths": to_list_array(lengths[first_indices].astype(np.int32), sizes),
            "weights": to_list_array(np.bincount(codes).astype(np.int32), sizes),
        }
    )


def _count_group(group: pa.Table, min_count: int) -> pa.Table:
    """Count a group's frequent phrases of at least ``lead`` words, whose counts are complete."""
    lang = group["lang"][0]
    lead = group["lead"][0].as_py()
    lengths, weights = (
        pc.list_flatten(group[name]).to_numpy() for name in ("lengths", "weights")
    )
    words = split_words(
        flatten_bytes(group["text"].cast(pa.large_binary()).combine_chunks())[0]
    )
    suffixes = Suffixes(words, np.cumsum(lengths) - lengths, lengths, weights)
    counts_by_length = list(enumerate(find_frequent_prefixes(suffixes, min_count), 1))[
        lead - 1 :
    ]
    # Every word of the corpus is in exactly one group with lead 1.
    counts_by_length.append(
        (0, (pa.array([b" "]), np.array([weights.sum() if lead == 1 else 0])))
    )
    return pa.concat_tables(
        pa.table(
            {
                "lang": pa.repeat(lang, len(counts)),
                "phrase": pc.binary_slice(phrases, 0, -1).cast(pa.string()),
                "n_words": np.full(len(counts), n_words, np.int32),
                "count": counts,
            }
        )
        for n_words, (phrases, counts) in counts_by_length
    )
