"""Count the frequent prefixes of suffixes using multikey three-way quicksort.

This follows Bentley and Sedgewick ("Fast algorithms for sorting and searching strings", 1997), with
words in place of characters. A partition of suffix pointers is split around a pivot word. The
lesser and greater parts are split again at the same depth. The equal part is one phrase: its size
is the phrase's count, and it advances to the next word. Parts too small to contain a frequent
phrase are pruned without sorting. Each step is vectorized over all active partitions with NumPy.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from siteledger.llm.tasks import unflatten_bytes, flatten_bytes

BLANK = ord(" ")


class Suffixes(NamedTuple):
    """Suffixes as pointers into ``words``, with their lengths in words and occurrence counts."""

    words: pa.Array
    pointers: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray


class _Partitions(NamedTuple):
    """Contiguously stored partitions: their member indices, sizes and total weights."""

    members: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def find_frequent_prefixes(
    suffixes: Suffixes, min_count: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the prefixes occurring at least ``min_count`` times and their counts, by length."""
    words, pointers, lengths, weights = suffixes
    sizes = np.array([len(pointers)])
    rng = np.random.default_rng(0)
    for depth in range(lengths.max(initial=0)):
        active, sizes, _ = _filter_frequent_parts(
            lengths > depth, sizes, weights, min_count
        )
        if not len(sizes):
            return
        keys = (
            words.take(pointers[active] + depth).dictionary_encode().indices.to_numpy()
        )
        equal = _partition_by_key(keys, sizes, weights[active], min_count, rng)
        members = active[equal.members]
        sizes = equal.sizes
        pointers = pointers[members]
        lengths = lengths[members]
        weights = weights[members]
        phrase_starts = pointers[np.cumsum(sizes) - sizes]
        yield join_words(
            words, phrase_starts, np.full(len(phrase_starts), depth + 1)
        ), equal.counts


def split_words(text: np.ndarray) -> pa.Array:
    """Split a byte array of space-terminated words, keeping each word's single trailing space."""
    return unflatten_bytes(
        text, np.concatenate([[0], np.flatnonzero(text == BLANK) + 1])
    )


def join_words(words: pa.Array, pointers: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Concatenate the ``lengths`` words starting at each pointer into one value."""
    bounds = _sizes_to_offsets(lengths)
    indices = np.repeat(pointers - bounds[:-1], lengths) + np.arange(bounds[-1])
    data, offsets = flatten_bytes(words.take(indices))
    return unflatten_bytes(data, offsets[bounds])


def _partition_by_key(
    keys: np.ndarray,
    sizes: np.ndarray,
    weights: np.ndarray,
    min_count: int,
    rng: np.random.Generator,
) -> _Partitions:
    """Repeat three-way partitioning until only frequent partitions of equal keys remain."""
    indices, finished = np.arange(len(keys)), []
    while len(sizes):
        sample_indices = (
            np.cumsum(sizes) - 1 - rng.integers(sizes, size=(3, len(sizes)))
        )
        pivots = np.repeat(np.sort(keys[sample_indices], axis=0)[1], sizes)
        less, equal, greater = (
            _filter_frequent_parts(compare(keys, pivots), sizes, weights, min_count)
            for compare in (np.less, np.equal, np.greater)
        )
        finished.append(equal._replace(members=indices[equal.members]))
        members, sizes, _ = _concat_partitions([less, greater])
        keys, weights, indices = keys[members], weights[members], indices[members]
    return _concat_partitions(finished)


def _filter_frequent_parts(
    mask: np.ndarray, sizes: np.ndarray, weights: np.ndarray, min_count: int
) -> _Partitions:
    """Filter each partition by ``mask`` and drop those with a total weight below ``min_count``."""
    members = np.flatnonzero(mask)
    bounds = np.searchsorted(members, _sizes_to_offsets(sizes))
    sizes = np.diff(bounds)
    counts = np.diff(_sizes_to_offsets(weights[members])[bounds])
    frequent = counts >= min_count
    return _Partitions(
        members[np.repeat(frequent, sizes)], sizes[frequent], counts[frequent]
    )


def _concat_partitions(parts: Sequence[_Partitions]) -> _Partitions:
    return _Partitions(*map(np.concatenate, zip(*parts)))


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets
