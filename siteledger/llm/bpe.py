"""Byte-level BPE encoding and decoding, with merges chosen by a segment tree.

Both are narrow transformations: the vocabulary is broadcast and no shuffle is needed.
"""

import sys
from array import array
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.pretokens import PieceCache, as_list, split_pretokens
from siteledger.llm.tasks import (
    unflatten_bytes,
    flatten_bytes,
    slice_by_bytes,
    sanitize_text,
    with_computed_columns,
)
from siteledger.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary

_NO_MERGE, _NO_SYMBOL = sys.maxsize, -1

#: Longer pre-tokens are stored in typed arrays, which are slower than lists but far smaller.
_SHORT_PRETOKEN_LIMIT = 1024


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text and add ``token_ids`` and ``n_tokens`` columns.

    The IDs match those of the tokenizers library without added special tokens; a special token
    inside a text is encoded as its single ID. IDs are returned as an array or, if ``packed``, as a
    binary value of little-endian unsigned 32-bit integers. ``round_trip`` also adds the ``decoded``
    column of `decode_ids` without needing a second Python worker per task.

    Null or empty text produces no IDs. Text is never truncated; the longest pre-token needs about
    35 bytes of memory per input byte. All rows are preserved, and duplicate texts within a batch
    are encoded once. Empty input gives empty output. Other columns pass through unless an output
    column overwrites them.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        BytePairCodec(vocabulary)
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        dict_encoded = texts.dictionary_encode()
        encoded_chunks = [
            broadcast_codec.value.encode(chunk)
            for chunk in slice_by_bytes(dict_encoded.dictionary)
        ]
        encoded = pa.concat_arrays(encoded_chunks).take(dict_encoded.indices)
        data, byte_offsets = flatten_bytes(encoded)
        token_offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        if packed:
            ids = encoded.cast(pa.binary())
        else:
            ids = pa.ListArray.from_arrays(
                pa.array(token_offsets, pa.int32()), data.view("<i4")
            )
        columns = {"token_ids": ids, "n_tokens": np.diff(token_offsets)}
        if round_trip:
            columns["decoded"] = pa.concat_arrays(
                list(map(broadcast_codec.value.decode, slice_by_bytes(encoded)))
            )
        return pa.record_batch(columns).to_struct_array()

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return with_computed_columns(
        docs,
        encode_batch,
        output_schema + ", decoded string" * round_trip,
        sanitize_text(text_col),
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token IDs into a ``decoded`` column, including special tokens.

    A null list decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Rows and other columns are preserved as in `encode_texts`.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(vocabulary))

    def decode_batch(values: pa.Array) -> pa.Array:
        texts = [
            broadcast_codec.value.decode(chunk)
            for chunk in slice_by_bytes(_pack_ids(values))
        ]
        return pa.StructArray.from_arrays([pa.concat_arrays(texts)], ["decoded"])

    return with_computed_columns(df, decode_batch, "decoded string", F.col(ids_col))


def merge_symbols(
    symbols: Sequence[int],
    ranks: Mapping[tuple[int, int], int],
    merged_ids: Sequence[int],
) -> Sequence[int]:
    """Repeatedly apply the lowest-rank merge, leftmost first, until none remain, in O(n log n).

    ``ranks`` maps each mergeable pair to its rank, and ``merged_ids`` maps a rank to the resulting
    symbol. Leaf ``i`` of the segment tree stores ``rank * n + i`` for the pair starting at position
    ``i``, and each internal node stores the minimum of its children. The root is therefore always
    the next merge, and each merge updates at most three leaves.
    """
    n = len(symbols)
    int32_container, int64_container = _choose_containers(n)
    symbols = int32_container(symbols)
    if n < 2:
        return symbols
    # A trailing sentinel marks "no neighbour" at both ends of the linked list.
    symbols.append(_NO_SYMBOL)
    prev_index = int32_container(range(-1, n))
    next_index = int32_container(range(1, n + 2))
    tree = int64_container([_NO_MERGE]) * (2 * n)
    for index, rank in enumerate(map(ranks.get, pairwise(symbols))):
        if rank is not None:
            tree[n + index] = rank * n + index
    for node in range(n - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update_tree(index: int, rank: int | None) -> None:
        node = n + index
        min_value = _NO_MERGE if rank is None else rank * n + index
        while node and tree[node] != min_value:
            tree[node] = min_value
            if tree[node ^ 1] < min_value:
                min_value = tree[node ^ 1]
            node >>= 1

    while tree[1] != _NO_MERGE:
        rank, left = divmod(tree[1], n)
        right = next_index[left]
        predecessor = prev_index[left]
        successor = next_index[right]
        symbol = symbols[left] = merged_ids[rank]
        symbols[right] = _NO_SYMBOL
        next_index[left], prev_index[successor] = successor, left
        update_tree(right, None)
        update_tree(left, ranks.get((symbol, symbols[successor])))
        if predecessor >= 0:
            update_tree(predecessor, ranks.get((symbols[predecessor], symbol)))
    return int32_container(symbol for symbol in symbols if symbol != _NO_SYMBOL)


def _choose_containers(n_symbols: int) -> tuple[Callable, Callable]:
    """Return the 32-bit and 64-bit integer container constructors for a pre-token of this size."""
    return (
        (list, list)
        if n_symbols <= _SHORT_PRETOKEN_LIMIT
        else (partial(array, "i"), partial(array, "q"))
    )


class BytePairCodec:
    """BPE encoder and decoder for Arrow arrays. Lookup tables are built lazily on first use."""

    def __init__(self, vocabulary: Vocabulary):
        vocabulary.require_byte_level()
        model = vocabulary.model()
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if "merges" not in model or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"This needs a BPE model that sets none of {', '.join(unsupported_options)}"
            )
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as packed token IDs."""
        return self._pretokens.joined(
            split_pretokens(texts, list(self._vocabulary.special_ids))
        )

    def decode(self, packed: pa.Array) -> pa.StringArray:
        """Decode each packed sequence of token IDs to text."""
        data, byte_offsets = flatten_bytes(packed)
        ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(self._spellings) - 1)
        token_bytes, token_starts = flatten_bytes(self._spellings.take(ids))
        texts = as_list(
            unflatten_bytes(
                token_bytes, token_starts[byte_offsets // TOKEN_ID_DTYPE.itemsize]
            )
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _pretokens(self) -> PieceCache:
        model = self._vocabulary.model()
        special_ids = self._vocabulary.special_ids
        token_to_id = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        merged_ids = [token_to_id[left + right] for left, right in pairs]
        byte_ids = [token_to_id[char] for char in _build_byte_alphabet()]

        def encode_pretoken(pretoken: bytes) -> bytes:
            if pretoken in special_ids:
                ids = [special_ids[pretoken]]
            else:
                int32_container, _ = _choose_containers(len(pretoken))
                ids = merge_symbols(
                    int32_container(map(byte_ids.__getitem__, pretoken)),
                    ranks,
                    merged_ids,
                )
            return np.array(ids, TOKEN_ID_DTYPE).tobytes()

        return PieceCache(lambda pretokens: list(map(encode_pretoken, pretokens)))

    @cached_property
    def _spellings(self) -> pa.LargeBinaryArray:
        """Lookup table from token ID to bytes, with a trailing empty entry for unknown IDs."""
        char_to_byte = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
        id_to_bytes = {
            token_id: token for token, token_id in self._vocabulary.special_ids.items()
        }
        for token, token_id in self._vocabulary.model()["vocab"].items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        token_ids = range(max(id_to_bytes) + 2)
        return pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in token_ids],
            pa.large_binary(),
        )


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 onward."""
    substitutes = map(chr, range(0x100, 0x200))
    latin1_chars = map(chr, range(0x100))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    ]


def _pack_ids(values: pa.Array) -> pa.Array:
    if not pa.types.is_list(values.type):
        return values.fill_null(b"")
    unknown_id = np.iinfo(TOKEN_ID_DTYPE).max
    ids = values.flatten().cast(pa.int64()).fill_null(unknown_id).to_numpy()
    ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids).astype(
        TOKEN_ID_DTYPE
    )
    token_offsets = np.concatenate(
        [[0], np.cumsum(values.value_lengths().fill_null(0).to_numpy())]
    )
    return unflatten_bytes(ids, token_offsets * TOKEN_ID_DTYPE.itemsize)
