"""Detect and collapse periodic runs of words, such as repetition loops in generated text.

Diagonal q of a text compares every word with the one q positions before it, so m consecutive
matches on it form a span of m + q words with period q. Each text is scanned once from left to
right, tracking only the diagonals that match at the current word. No shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.tasks import sanitize_text, with_computed_columns

#: Minimum lookback distance for earlier occurrences of a word. One less than a power of two.
_NEAR = 15

_RUN_TYPE = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()}
)
_RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>,"
    " collapsed string"
)


class Run(NamedTuple):
    """A span of ``length`` words from word index ``start``, with smallest period ``period``."""

    start: int
    length: int
    period: int


def with_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_length: int = 6, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, the periodic ``runs`` and the ``collapsed`` text for each full document.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    periodic span of at least ``min_length`` words and at least ``min_repeats`` times its smallest
    period. Runs may overlap, and are sorted by start and then period. ``collapsed`` drops the words
    after the first period of each run and joins the rest with single spaces.

    A null or empty text has no words and no runs, and collapses to the empty string. Memory use
    depends only on the longest text. All rows are kept, including duplicates, and an empty table
    stays empty. Other columns pass through, unless one of the three new columns overwrites them.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")

    def process_text(value: bytes) -> tuple:
        words = value.split()
        runs = sorted(
            find_runs(words, min_repeats, min_length), key=lambda r: (r.start, r.period)
        )
        return (
            len(words),
            runs,
            b" ".join(_collapse_runs(words, runs) if runs else words),
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([process_text(value.as_py()) for value in texts], _RESULT_TYPE)

    return with_computed_columns(
        docs, process_batch, _RESULT_SCHEMA, sanitize_text(text).cast("binary")
    )


def longest_run(runs: Column | str = "runs") -> Column:
    """Return the longest of a text's ``runs`` (the first on ties), or null if there are none."""
    lengths = F.transform(runs, lambda run: run["length"])
    return F.get(
        runs, (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )


def find_runs(
    words: Sequence, min_repeats: int = 4, min_length: int = 6
) -> Iterator[Run]:
    """Yield every run as soon as the word that ends it is read.

    Each word extends the active diagonals on which it matches and closes the others. Its remaining
    earlier occurrences open new diagonals. Opening all of them would be quadratic, so large lags
    are opened lazily and their missed matches are counted by scanning backwards:

    - Lags of ``2 ** k`` or more are scheduled only at every ``2 ** k``-th word.
    - Lags scheduled deep inside a span with a shorter period are deferred until it ends.

    No run is missed: its lag is scheduled within its second period, and each later period has a
    word that does not end a fourfold repeat of a shorter pattern. Otherwise the period would not be
    the smallest.
    """
    last_seen, prev_positions = {}, []
    diagonals: dict[int, int] = {}
    # Bit k of these masks represents the lags from 2 ** k up to the next power of two.
    deferred_mask = 0
    for pos, word in enumerate(chain(words, [None])):
        prev_pos = last_seen.get(word, -1)
        last_seen[word] = pos
        prev_positions.append(prev_pos)
        scheduled_mask = pos ^ (pos + 1) | _NEAR
        if pos - prev_pos > scheduled_mask and not diagonals:
            continue

        scheduled_mask |= deferred_mask
        allowed_mask = scheduled_mask
        next_diagonals = {}
        emitted_lengths = []
        for lag in sorted(diagonals):
            length = diagonals[lag] + lag
            if words[pos - lag] == word:
                next_diagonals[lag] = diagonals[lag] + 1
                if length >= 4 * lag:
                    allowed_mask &= (1 << lag.bit_length()) - 1
            # A multiple of the smallest period ends at the same word with the same length.
            elif (
                length >= min_repeats * lag
                and length >= min_length
                and length not in emitted_lengths
            ):
                emitted_lengths.append(length)
                yield Run(pos - length, length, lag)

        lookback_cutoff = max(pos - (1 << allowed_mask.bit_length()), -1)
        while prev_pos > lookback_cutoff:
            if pos - prev_pos not in next_diagonals:
                n_matches = 1
                while (
                    n_matches <= prev_pos
                    and words[prev_pos - n_matches] == words[pos - n_matches]
                ):
                    n_matches += 1
                next_diagonals[pos - prev_pos] = n_matches
            prev_pos = prev_positions[prev_pos]
        diagonals = next_diagonals
        deferred_mask = scheduled_mask ^ allowed_mask


def _collapse_runs(words: list[bytes], runs: list[Run]) -> Iterator[bytes]:
    keep_mask = bytearray(b"\x01") * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return compress(words, keep_mask)
