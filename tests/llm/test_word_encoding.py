"""Tests that word-level encoding minimizes tokenizer calls and matches the reference token IDs.

All texts and modified tokenizers are synthetic.
"""

import json
import string
import unicodedata
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from siteledger.llm.pretokens import PackedCache
from siteledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from siteledger.llm.vocabulary import Vocabulary
from tests.llm.samples import reference_token_ids, library_tokenizer

_TEXTS = [
    "",
    " \t\n",
    "Crane crane\nCRANE cranes, crane.hook Crane.Hook",
    "<|endoftext|> <|ENDOFTEXT|> Été ÉTÉ été, J̌, ǰ, İ. क़. a≠b",
    *(f"Straße{mark}It{mark}s café{mark}{mark}" for mark in string.punctuation),
]


def assert_matches_reference_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    for text, ids in zip(texts, encoded, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference_token_ids(
            tokenizer, text
        ), ascii(text)


def test_word_is_encoded_once_regardless_of_case_and_context():
    vocabulary = Vocabulary.load(WORD_TOKENIZER)
    vocabulary._library = tokenizer = Mock(wraps=library_tokenizer(WORD_TOKENIZER))
    assert_matches_reference_ids(
        vocabulary, ["Crane crane\nCRANE  crane) crane,", "Café café, café)"]
    )
    assert_matches_reference_ids(vocabulary, ["\tcRaNe, CAFé"])

    encoded_pieces = [
        piece for call in tokenizer.encode.call_args_list for piece in call.args[0]
    ]
    assert sorted(encoded_pieces) == [")", ","]
    assert tokenizer.model.tokenize.call_count == 2


def test_packed_cache_computes_short_keys_once():
    computed, long_key = [], b"x" * 65
    cache = PackedCache(lambda keys: computed.extend(keys) or keys)
    for keys in ([b"a", b"", long_key], [b"b", b"a"], [], [long_key, b"", b"b"]):
        assert cache.get(pa.array(keys, pa.large_binary())).to_pylist() == keys
    assert computed == [b"a", b"", long_key, b"b", long_key]


@given(
    st.lists(
        st.lists(st.text("a\0", max_size=3).map(str.encode) | st.binary(max_size=70))
    )
)
def test_packed_cache_handles_collisions_and_overflow(batches):
    def compute(keys):
        return [key[::-1] + b"!" for key in keys]

    cache = PackedCache(compute, size=200)
    for keys in batches * 2:
        assert cache.get(pa.array(keys, pa.large_binary())).to_pylist() == compute(keys)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_match_reference_across_unicode_scripts(name):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    texts = [
        f"A{char}, {char}{char}) {unicodedata.normalize('NFD', char)}'s"
        for char in characters
    ]
    assert_matches_reference_ids(Vocabulary.load(name), _TEXTS + texts)


@pytest.mark.parametrize(
    "normalizers", [[], ["NFC"], ["Lowercase"], ["Lowercase", "NFC"]]
)
@pytest.mark.parametrize("prefix_space", [False, True])
def test_respects_normalizer_and_pre_tokenizer_config(normalizers, prefix_space):
    definition = json.loads(Vocabulary.load(WORD_TOKENIZER).definition)
    definition["normalizer"]["normalizers"] = [{"type": name} for name in normalizers]
    definition["pre_tokenizer"]["pretokenizers"][-1]["add_prefix_space"] = prefix_space
    assert_matches_reference_ids(Vocabulary(json.dumps(definition)), _TEXTS)


@pytest.mark.parametrize("special", ["Crane", "crane.hook", "a≠b"])
@pytest.mark.parametrize("normalized", [False, True])
def test_word_like_added_tokens_are_not_split(special, normalized):
    tokenizer = library_tokenizer(WORD_TOKENIZER)
    tokenizer.add_tokens([AddedToken(special, normalized=normalized)])
    assert_matches_reference_ids(Vocabulary(tokenizer.to_str()), _TEXTS)
