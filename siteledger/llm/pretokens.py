"""Vectorized splitting of text batches into pieces that a tokenizer encodes independently.

Pieces repeat heavily in text, so the tokenizing operators encode each distinct piece once and
cache the result in a `PieceCache` or a `PackedCache`.
"""

import re
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.normalizers import NFC, Lowercase
from tokenizers.pre_tokenizers import ByteLevel

from siteledger.llm.tasks import unflatten_bytes, flatten_bytes

_LETTER, _NUMBER, _SYMBOL, _BLANK = range(4)

#: Finer-grained character classes used by `split_word_pieces`.
_PLAIN_LETTER, _MARK, _ASCII_BLANK = range(4, 7)

#: English contraction suffixes that are separate pre-tokens in byte-level BPE.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

#: Hangul jamo, the only letters below U+10000 that NFC composes with the preceding character.
_JAMO = range(0x1100, 0x1200)


class Pieces(NamedTuple):
    """The pieces of a text batch. Text ``i`` consists of ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray


class PieceCache:
    """A bounded, per-worker generational cache of ``compute`` results, keyed by piece.

    When the young generation is full it replaces the old one, so recurring pieces stay cached.
    """

    _LONGEST_KEPT = 64

    def __init__(
        self, compute: Callable[[list[bytes]], list], generation: int = 340_000
    ):
        self._compute = compute
        self._generation = generation
        self._young: dict = {}
        self._old: dict = {}

    def get(self, pieces: list[bytes]) -> list:
        """Return the result for each piece, computing all cache misses in one call."""
        if len(self._young) >= self._generation:
            self._young, self._old = {}, self._young
        results = list(map(self._young.get, pieces))
        young_misses = [i for i, result in enumerate(results) if result is None]
        for i in young_misses:
            results[i] = self._old.pop(pieces[i], None)
        misses = [i for i in young_misses if results[i] is None]
        for i, result in zip(misses, self._compute([pieces[i] for i in misses])):
            results[i] = result
        for i in young_misses:
            if len(pieces[i]) <= self._LONGEST_KEPT:
                self._young[pieces[i]] = results[i]
        return results

    def joined(self, pieces: Pieces) -> pa.LargeBinaryArray:
        """Concatenate the results of each text's pieces. The results must be bytes."""
        encoded = pieces.values.dictionary_encode()
        results = pa.array(self.get(as_list(encoded.dictionary)), pa.large_binary())
        data, offsets = flatten_bytes(results.take(encoded.indices))
        return unflatten_bytes(data, offsets[pieces.bounds])


class PackedCache:
    """A variant of `PieceCache` for bytes results, with vectorized lookups.

    Pieces and their results are interleaved in a buffer of ``size`` bytes, which is reset when
    full; including its index, the cache uses twice that. Each hash slot points to the latest piece
    stored there. Lookups compare the piece itself, so a collision causes a cache miss, never a
    wrong result.
    """

    _LONGEST_KEPT = 64
    _WEIGHTS = np.random.default_rng(0).integers(
        1 << 64, size=_LONGEST_KEPT, dtype=np.uint64
    )

    #: Unused slots point to an empty sentinel pair at the start of the buffer.
    _FIRST_PLACE = 2

    def __init__(
        self, compute: Callable[[list[bytes]], list[bytes]], size: int = 40 << 20
    ):
        self._compute = compute
        self._data = np.zeros(size, np.uint8)
        self._offsets = np.zeros(size // 12, np.int64)
        self._places = np.zeros(size // 12, np.int32)
        self._count = self._FIRST_PLACE

    def get(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the result for each piece, computing all cache misses in one call."""
        slots = self._slots(pieces)
        indices = self._places[slots]
        entries = unflatten_bytes(self._data, self._offsets[: self._count + 1])
        is_miss = np.asarray(pc.not_equal(entries.take(indices), pieces)) | (
            indices == 0
        )
        misses = pieces.filter(is_miss)
        computed = pa.array(self._compute(as_list(misses)), pa.large_binary())
        results = pc.replace_with_mask(entries.take(indices + 1), is_miss, computed)
        self._keep(misses, computed, slots[is_miss])
        return results

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(pieces)
        sizes = np.minimum(np.diff(offsets), self._LONGEST_KEPT)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        positions = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
        weighted = (
            data[np.repeat(offsets[:-1], sizes) + positions] * self._WEIGHTS[positions]
        )
        hashes = np.diff(np.pad(np.cumsum(weighted), (1, 0))[bounds])
        return (hashes >> 32).astype(np.int64) % len(self._places)

    def _keep(self, pieces: pa.Array, results: pa.Array, slots: np.ndarray) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(pieces).to_numpy() <= self._LONGEST_KEPT
        )
        pair_indices = np.column_stack([cacheable, cacheable + len(pieces)]).ravel()
        data, offsets = flatten_bytes(
            pa.concat_arrays([pieces, results]).take(pair_indices)
        )
        start = self._count
        used_bytes = self._offsets[self._count]
        if used_bytes + len(data) > len(self._data) or start + len(offsets) > len(
            self._offsets
        ):
            self._places.fill(0)
            self._count = self._FIRST_PLACE
            return
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[start : start + len(offsets)] = used_bytes + offsets
        self._count += len(pair_indices)
        self._places[slots[cacheable]] = np.arange(start, self._count, 2)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list without creating an Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_pretokens(texts: pa.Array, special_tokens: Sequence[bytes] = ()) -> Pieces:
    """Split texts into byte-level BPE pre-tokens, keeping ``special_tokens`` intact.

    A pre-token is a contraction, a run of letters, numbers or symbols with at most one leading
    space, or a run of whitespace. The last whitespace character before a word is split off its run.
    """
    data, offsets = flatten_bytes(texts)
    classes, is_lead_byte = _classify_characters(data, _classify_code_point)
    special_spans = _find_string_spans(data, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[[offset for span in special_spans for offset in span]] = True

    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    is_whitespace = classes == _BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while not (at_lead_byte := is_lead_byte[last_whitespace]).all():
        last_whitespace -= ~at_lead_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(suffix)):
            matches = matches[~is_boundary[matches + i]]
            matches = matches[data[matches + i] == suffix[i]]
        is_start[matches + 1] = False
        is_start[matches + len(suffix)] = True

    for start, stop in special_spans:
        is_start[start + 1 : stop] = False
    return _build_pieces(data, offsets, is_start)


def split_word_pieces(texts: pa.Array, punctuation: str) -> Pieces:
    """Split texts at word ends and before whitespace runs that start with an ASCII character.

    A word ends where a plain letter is followed by one of the ASCII ``punctuation`` characters.
    """
    data, offsets = flatten_bytes(texts)
    classes, _ = _classify_characters(
        data,
        lambda p: _MARK if chr(p) in punctuation else _classify_with_plain_letters(p),
    )
    before, after = classes[:-1], classes[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        (after == _ASCII_BLANK) & (before != _ASCII_BLANK) & (before != _BLANK)
    )
    is_start[1:-1] |= (after == _MARK) & (before == _PLAIN_LETTER)
    is_start[offsets] = True
    return _build_pieces(data, offsets, is_start)


def are_plain_words(pieces: pa.Array) -> np.ndarray:
    """Return a mask of the pieces that are non-empty and contain only plain letters.

    A plain letter is an ASCII letter, or one that is unchanged by both NFC and lowercasing,
    regardless of the preceding character.
    """
    data, offsets = flatten_bytes(pieces)
    non_plain = np.flatnonzero(
        _classify_characters(data, _classify_with_plain_letters)[0] != _PLAIN_LETTER
    )
    return (np.diff(np.searchsorted(non_plain, offsets)) == 0) & (np.diff(offsets) > 0)


def _build_pieces(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> Pieces:
    piece_offsets = np.flatnonzero(is_start)
    return Pieces(
        unflatten_bytes(data, piece_offsets), np.searchsorted(piece_offsets, offsets)
    )


def _find_string_spans(
    data: np.ndarray, offsets: np.ndarray, strings: Sequence[bytes]
) -> list[tuple[int, int]]:
    """Find the spans of ``strings`` within each text, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
    )
    if not strings or not pattern.search(data.data):
        return []
    text_spans = zip(offsets[:-1], offsets[1:])
    return [
        match.span()
        for span in text_spans
        for match in pattern.finditer(data.data, *span)
    ]


def _classify_characters(
    data: np.ndarray, classify: Callable[[int], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's character class and a mask of lead bytes. Requires valid UTF-8."""
    ascii_classes = bytes(map(classify, range(0x80))).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    is_lead_byte = data & 0xC0 != 0x80
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.array([classify(point) for point in distinct.tolist()], np.uint8)[
        inverse
    ]
    classes[non_ascii] = char_classes[np.cumsum(is_lead_byte[non_ascii]) - 1]
    return classes, is_lead_byte


@cache
def _classify_code_point(point: int) -> int:
    """Classify a code point using ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(point))) == 1:
            return char_class
    return _BLANK


@cache
def _classify_with_plain_letters(point: int) -> int:
    char_class = _classify_code_point(point)
    character = chr(point)
    if point < 0x80:
        return {_LETTER: _PLAIN_LETTER, _BLANK: _ASCII_BLANK}.get(
            char_class, char_class
        )
    if char_class != _LETTER or point > 0xFFFF or point in _JAMO:
        return char_class
    unchanged = all(
        step.normalize_str(character) == character for step in (NFC(), Lowercase())
    )
    return _PLAIN_LETTER if unchanged else char_class
