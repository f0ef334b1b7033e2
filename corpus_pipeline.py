"""Four-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input data directory. Its
result is checkpointed to Parquet, so losing an executor only recomputes part of one stage. Every
stage processes texts in full, without truncation, and returns an empty DataFrame for empty
input.

    spark-submit corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from siteledger import build_session
from siteledger.llm.bpe import encode_texts
from siteledger.llm.mixing import repeat_copies, word_count
from siteledger.llm.queries import (
    BYTE_TOKENIZER,
    read_table,
    standard_mix,
    fit_toxicity_model,
)
from siteledger.llm.simhash import drop_near_duplicates
from siteledger.llm.tasks import unused_column_name
from siteledger.llm.toxicity import drop_toxic
from siteledger.llm.vocabulary import Vocabulary
from siteledger.plans.scratch import release, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the grammar model fitted to the labelled data in ``sf_dir``.

    Other rows are unchanged, including duplicates and rows with null or empty text. A single toxic
    clause anywhere in a long text flags it. Extra columns are preserved, whatever their names.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Texts with no words, including nulls, form one cluster. Identical rows are deduplicated. The
    fingerprint covers every shingle of a long text. Extra columns are preserved, whatever their names.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting each row zero, one or two times.

    An upsampled copy keeps its ``doc_id``. Null is treated as a separate source, and null text has
    zero words. Duplicate rows share one sampling decision, and texts are never split. Extra columns
    are preserved, whatever their names.
    """
    sampling_column = unused_column_name(docs, "mix")
    return repeat_copies(
        standard_mix(docs, word_count(), sampling_column), sampling_column
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``.

    Null text yields no token ids, and long text is not truncated. Duplicate rows are kept, and
    adjacent duplicates are encoded only once. Extra columns are preserved, except that existing
    ``token_ids`` and ``n_tokens`` columns are overwritten.
    """
    return encode_texts(docs, Vocabulary.load(BYTE_TOKENIZER)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, storing two stage outputs at a time."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as checkpoint:
            result = checkpoint(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline on the folder that the command line names, and write the token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
