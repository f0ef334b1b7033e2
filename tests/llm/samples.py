"""Synthetic texts and tables shared by the LLM tests."""

import os
import random

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "It's  what they'll say,\r\n\r\n  isn't it?  ",
    "Zweiäugig, İstanbul, ΟΔΟΣ, 東京, cafe\u0301, 😀\x00\u3000x",
    "a  <|endoftext|>'s <|startoftext|><|endoftext",
    "a" * 20_000,
    " ".join(f"w{i % 9973}" for i in range(120_000)),
]

_FRAGMENTS = [
    *"asDl'  \n\t\xa0\u3000\x1c\x85éİΣ\u0301\u09581٣.,😀\x00",
    *(
        "'s",
        "'re",
        "'ll",
        "ve",
        "  ",
        "<|",
        "<|endoftext|>",
        "<|startoftext|>",
        " the",
        "ing",
    ),
]

#: Strategy for text batches that concentrate on the edge cases where pre-tokenizers differ.
edge_case_batches = st.lists(
    st.lists(
        st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join),
    max_size=20,
)


def table(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    struct_array = pa.array(rows, pa.struct(to_arrow_schema(struct_type)))
    return spark.createDataFrame(
        pa.Table.from_struct_array(struct_array), struct_type
    ).coalesce(3)


def make_edge_case_documents(spark):
    """Return rows and a DataFrame of the enumerated `EDGE_CASE_TEXTS`, plus a duplicate and a null id."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "word"), (None, "no id")]
    return rows, table(spark, rows, "doc_id bigint, text string")


def library_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate synthetic words with a long-tailed frequency distribution."""
    return [f"w{int(5000 ** rng.random())}" for _ in range(n_words)]
