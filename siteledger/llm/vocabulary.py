"""A tokenizer definition wrapper that can be broadcast to executors."""

import json
import os
import string
import unicodedata
from functools import cached_property, partial
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from siteledger.llm.pretokens import (
    PackedCache,
    are_plain_words,
    as_list,
    split_word_pieces,
)
from siteledger.llm.tasks import unflatten_bytes, flatten_bytes

#: Token ids are packed as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

#: Normalizers and pre-tokenizers that never cross the boundaries from `split_word_pieces`.
_PER_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

#: The pre-tokenizer that only maps bytes to characters, and the character it uses for a space.
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
_BYTE_LEVEL_SPACE = "\u0120"


class Vocabulary:
    """Wraps the JSON definition of a Hugging Face ``tokenizers`` tokenizer.

    Its serialized size is that of the definition file regardless of the corpus, so it is safe to
    broadcast. Only the driver needs access to the file.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load ``filename`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
        )

    def __reduce__(self):
        return Vocabulary, (self.definition,)

    def model(self) -> dict:
        """Return the definition's model section: its settings, ``vocab`` and ``merges``."""
        return json.loads(self.definition)["model"]

    @cached_property
    def special_ids(self) -> dict[bytes, int]:
        """Mapping of special tokens, which always encode as a single token, to their ids."""
        return {
            token["content"].encode(): token["id"]
            for token in self._steps["added_tokens"]
        }

    @property
    def highest_id(self) -> int:
        return max(self._library.get_vocab().values())

    def require_byte_level(self) -> None:
        """Raise ValueError unless `split_pretokens` gives exactly this tokenizer's pre-tokens."""
        if self._steps["normalizer"] or not (
            self._splits_bytes and self._has_plain_specials
        ):
            raise ValueError(
                "This needs a byte-level tokenizer without normalizer or prefix space"
            )

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text to packed token ids, without adding special tokens.

        If the tokenizer processes words independently, each distinct word is encoded only once.
        """
        if not self._is_wordwise:
            return pa.array(
                self.encode_pieces(as_list(texts.cast(pa.binary()))), pa.large_binary()
            )
        pieces = split_word_pieces(texts, self._word_end_marks)
        raw_words = pieces.values.dictionary_encode()
        words = self._folded(raw_words.dictionary).dictionary_encode()
        ids = self._words.get(words.dictionary).take(words.indices)
        data, offsets = flatten_bytes(ids.take(raw_words.indices))
        return unflatten_bytes(data, offsets[pieces.bounds])

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 piece independently to packed token ids."""
        return _encode_pieces(self._library, pieces)

    def _folded(self, pieces: pa.Array) -> pa.Array:
        """Strip leading whitespace and ASCII-lowercase plain words, if token ids are unaffected."""
        if not self._isolates_words:
            return pieces
        words = pc.ascii_ltrim_whitespace(pieces.view(pa.large_string()))
        if {"type": "Lowercase"} in _get_sequence_steps(
            self._steps["normalizer"], "normalizers"
        ):
            words = pc.if_else(are_plain_words(words), pc.ascii_lower(words), words)
        return words.view(pa.large_binary())

    @cached_property
    def _steps(self) -> dict:
        return json.loads(self.definition) | {"model": None}

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> PackedCache:
        encode = _encode_words if self._isolates_words else _encode_pieces
        # A reference back to self would keep the cache alive after its broadcast is released.
        return PackedCache(partial(encode, self._library))

    @cached_property
    def _word_end_marks(self) -> str:
        """Punctuation that is safe to split before without breaking up a special token."""
        special_chars = unicodedata.normalize(
            "NFD", b"".join(self.special_ids).decode()
        )
        return "".join(char for char in string.punctuation if char not in special_chars)

    @property
    def _splits_bytes(self) -> bool:
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        pre_tokenizer = {"use_regex": True} | (self._steps["pre_tokenizer"] or {})
        return expected.items() <= pre_tokenizer.items()

    @property
    def _has_plain_specials(self) -> bool:
        options = ("single_word", "lstrip", "rstrip")
        return not any(
            token[option] for token in self._steps["added_tokens"] for option in options
        )

    @cached_property
    def _is_wordwise(self) -> bool:
        normalizers = _get_sequence_steps(self._steps["normalizer"], "normalizers")
        pre_tokenizers = _get_sequence_steps(
            self._steps["pre_tokenizer"], "pretokenizers"
        )
        special_chars = "".join(
            token["content"] for token in self._steps["added_tokens"]
        )
        return (
            all(step in _PER_WORD_NORMALIZERS for step in normalizers)
            and (self._splits_bytes or pre_tokenizers[:1] == [_SPLIT_PRE_TOKENIZER])
            and self._has_plain_specials
            and not any(char.isspace() for char in special_chars)
        )

    @cached_property
    def _isolates_words(self) -> bool:
        """Whether the model receives each run of letters unsplit and without leading whitespace."""
        pre_tokenizers = _get_sequence_steps(
            self._steps["pre_tokenizer"], "pretokenizers"
        )
        return (
            pre_tokenizers[:-1] == [_SPLIT_PRE_TOKENIZER]
            and _BYTE_LEVEL_PRE_TOKENIZER.items() <= pre_tokenizers[-1].items()
            and all(
                set(token.decode()) & set(string.punctuation)
                for token in self.special_ids
            )
        )


def _encode_words(library: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode normalized words like `_encode_pieces`, passing plain words directly to the model.

    Normalization and pre-tokenization are no-ops for plain words and cost more than the model.
    """
    plain_mask = are_plain_words(pa.array(words, pa.large_binary()))
    plain_ids = iter(_apply_model(library.model, list(compress(words, plain_mask))))
    other_ids = iter(_encode_pieces(library, list(compress(words, ~plain_mask))))
    return [
        next(plain_ids if is_plain else other_ids) for is_plain in plain_mask.tolist()
    ]


def _apply_model(model: Model, words: list[bytes], at_once: int = 256) -> list[bytes]:
    pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    packed = []
    for start in range(0, len(words), at_once):
        [(text, _)] = pre_tokenizer.pre_tokenize_str(
            b" ".join(words[start : start + at_once]).decode()
        )
        tokens = list(map(model.tokenize, text.split(_BYTE_LEVEL_SPACE)))
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens],
            TOKEN_ID_DTYPE,
        )
        packed += as_list(
            unflatten_bytes(
                ids, np.cumsum([0, *map(len, tokens)]) * TOKEN_ID_DTYPE.itemsize
            )
        )
    return packed


def _encode_pieces(
    library: Tokenizer, pieces: list[bytes], at_once: int = 1024
) -> list[bytes]:
    packed = []
    for start in range(0, len(pieces), at_once):
        words = [piece.decode() for piece in pieces[start : start + at_once]]
        encoding = library.encode(words, is_pretokenized=True, add_special_tokens=False)
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        packed += as_list(
            unflatten_bytes(
                np.array(encoding.ids, TOKEN_ID_DTYPE),
                offsets * TOKEN_ID_DTYPE.itemsize,
            )
        )
    return packed


def _get_sequence_steps(step: dict | None, steps_key: str) -> list[dict]:
    return step.get(steps_key, [step]) if step else []
