"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum of its pre-tokens' counts. The first tier is a compact broadcast
hash table of the corpus's frequent pre-tokens. Misses are encoded locally and cached per worker.
Pre-tokens are never exploded into rows or shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from siteledger.llm.pretokens import PieceCache, as_list, split_pretokens
from siteledger.llm.tasks import (
    flatten_bytes,
    map_batches,
    slice_by_bytes,
    sanitize_text,
    with_computed_columns,
)
from siteledger.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary

#: Hash table key size: up to 15 bytes for the pre-token and one byte for its length.
_KEY_BYTES = 16

#: Maximum number of summaries merged by a single task or by the driver.
_FAN_IN = 64

_SUMMARY_SCHEMA = "pretokens array<binary>, counts array<bigint>"


class LengthTable:
    """An open-addressing hash table mapping short pre-tokens to their token counts.

    Each 17-byte slot stores the full pre-token, so hash collisions cannot cause false matches.
    """

    def __init__(self, pretokens: pa.Array, lengths: Iterable[int]):
        self._bits = (2 * len(pretokens)).bit_length() or 1
        self._keys = np.zeros((1 << self._bits, 2), np.uint64)
        self._lengths = np.zeros(1 << self._bits, np.uint8)
        keys = _keys(pretokens)
        for key, slot, length in zip(keys, self._home(keys).tolist(), lengths):
            while self._lengths[slot]:
                slot = (slot + 1) % len(self._lengths)
            self._keys[slot], self._lengths[slot] = key, length

    def __len__(self) -> int:
        return int(np.count_nonzero(self._lengths))

    def lookup(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = _keys(pretokens)
        lengths = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            is_occupied = self._lengths[slots] > 0
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            is_match = (self._keys[slots] == keys[pending]).all(axis=1)
            lengths[pending[is_match]] = self._lengths[slots[is_match]]
            pending = pending[~is_match]
            slots = (slots[~is_match] + 1) % len(self._lengths)
        return lengths

    def _home(self, keys: np.ndarray) -> np.ndarray:
        golden_ratio = np.uint64(0x9E3779B97F4A7C15)
        hashes = (keys[:, 0] * golden_ratio + keys[:, 1]) * golden_ratio
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)


def count_tokens(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    length_table: LengthTable | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``: the UTF-8 size and token count of each full text.

    Counts match the tokenizers library without added special tokens; a special token string
    inside a text counts as one token. ``length_table`` affects only performance. If omitted, it
    is built from ``docs_df``, so pass a prebuilt table to scan the corpus only once.

    Null or empty texts have a count of 0. All rows are preserved, including duplicates, and empty
    input produces empty output. Other columns pass through unless the new columns replace them.
    """
    vocabulary.require_byte_level()
    if length_table is None:
        length_table = build_length_table(docs_df, vocabulary, text=text)
    counter_bc = docs_df.sparkSession.sparkContext.broadcast(
        _TokenCounter(vocabulary, length_table)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        n_tokens = np.concatenate(
            [counter_bc.value.count(chunk) for chunk in slice_by_bytes(texts)]
        )
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        return pa.StructArray.from_arrays([n_bytes, n_tokens], ["n_bytes", "n_tokens"])

    return with_computed_columns(
        docs_df, count_batch, "n_bytes bigint, n_tokens bigint", sanitize_text(text)
    )


def build_length_table(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 16_000,
    text: str = "text",
) -> LengthTable:
    """Build a lookup table of up to ``capacity`` frequent pre-tokens from all of ``docs_df``.

    Each task reduces its texts to a fixed-size Misra-Gries summary, and the summaries are merged
    by tree aggregation. Every short pre-token with a relative frequency above ``1 / capacity``
    is included.
    """
    special_tokens = list(vocabulary.special_ids)

    def count_pretokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        for batch in batches:
            for texts in slice_by_bytes(batch.column(0)):
                counts = split_pretokens(texts, special_tokens).values.value_counts()
                yield counts.filter(
                    pc.less(pc.binary_length(counts.field(0)), _KEY_BYTES)
                ).flatten()

    def summarise_partition(batches):
        yield _build_frequency_summary(count_pretokens(batches), capacity)

    def merge_summaries(batches):
        pairs = (
            (batch["pretokens"].flatten(), batch["counts"].flatten())
            for batch in batches
        )
        yield _build_frequency_summary(pairs, capacity)

    summaries_df = map_batches(
        docs_df.select(sanitize_text(text)), summarise_partition, _SUMMARY_SCHEMA
    )
    n_partitions = summaries_df.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        summaries_df = map_batches(
            summaries_df.repartition(n_partitions), merge_summaries, _SUMMARY_SCHEMA
        )
    pretokens = next(merge_summaries(summaries_df.toArrow().to_batches()))[
        "pretokens"
    ].flatten()
    return LengthTable(
        pretokens, _count_tokens_per_pretoken(vocabulary, as_list(pretokens))
    )


class _TokenCounter:
    """Counts tokens using the length table, falling back to a cached encoder on a miss.

    The cache is populated per worker and has the same lifetime as the broadcast variable.
    """

    def __init__(self, vocabulary: Vocabulary, length_table: LengthTable):
        self._vocabulary = vocabulary
        self._frequent = length_table

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(partial(_count_tokens_per_pretoken, self._vocabulary))

    def count(self, texts: pa.Array) -> np.ndarray:
        pretokens = split_pretokens(texts, list(self._vocabulary.special_ids))
        dict_array = pretokens.values.dictionary_encode()
        lengths = self._frequent.lookup(dict_array.dictionary)
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = self._cache.get(
            as_list(dict_array.dictionary.take(miss_indices))
        )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(lengths[dict_array.indices.to_numpy()])]
        )
        return np.diff(prefix_sums[pretokens.bounds])


def _count_tokens_per_pretoken(
    vocabulary: Vocabulary, pretokens: list[bytes]
) -> list[int]:
    return [
        len(ids) // TOKEN_ID_DTYPE.itemsize
        for ids in vocabulary.encode_pieces(pretokens)
    ]


def _build_frequency_summary(
    partial_counts: Iterable[tuple[pa.Array, pa.Array]], capacity: int
) -> pa.RecordBatch:
    """Merge pre-token counts into a one-row Misra-Gries summary of at most ``capacity`` entries."""
    candidates, counts = pa.array([], pa.binary()), np.zeros(0, np.int64)
    for pretokens, new_counts in partial_counts:
        dict_array = pa.concat_arrays(
            [candidates, pretokens.cast(pa.binary())]
        ).dictionary_encode()
        counts = np.bincount(
            dict_array.indices, np.concatenate([counts, new_counts])
        ).astype(np.int64)
        if len(counts) > capacity:
            counts -= np.partition(counts, -capacity - 1)[-capacity - 1]
        candidates, counts = (
            dict_array.dictionary.filter(counts > 0),
            counts[counts > 0],
        )
    row = [
        pa.ListArray.from_arrays([0, len(candidates)], values)
        for values in (candidates, counts)
    ]
    return pa.record_batch(row, ["pretokens", "counts"])


def _keys(pretokens: pa.Array) -> np.ndarray:
    """Pack each pre-token into two 64-bit words. Oversized pre-tokens never match a stored key."""
    data, offsets = flatten_bytes(pretokens)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < sizes[:, None]
    keys[:, -1] = sizes
    return keys.view(np.uint64)
