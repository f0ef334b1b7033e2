"""Predict a granulary name from each raw work name, so unclassified works appear in pivots."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import max_by_weight
from siteledger.functions.text import distinct_tokens
from siteledger.model import INT, STRING, Level, schema
from siteledger.operators.catalogue import with_level_names
from siteledger.plans.joins import (
    broadcast_if_small,
    splittable_join,
    repartition_for_compute,
)
from siteledger.plans.scratch import materialize, materialize_with_metrics
from siteledger.plans.sizing import repartition_by_row_count
from siteledger.sources.tables import Tables, create_local_dataframe

#: Smoothing weight: the share of tokens assumed to come from the corpus rather than the label.
_NOISE_SHARE = 0.3

#: Numbers and tokens under three letters may be sizes, but are mostly drawing references. Their
#: weight depends on the share of a label's works containing them, after subtracting this count.
_MARK_DISCOUNT = 0.9

#: Maximum number of entries in the broadcast token-by-label weight matrix.
_SHARED_WEIGHTS = 1 << 21


def get_labelled_works(tables: Tables) -> DataFrame:
    """Return the ``work_id`` and ``name`` of each named work, and its ``label`` if unambiguous."""
    level = Level.GRANULARY
    n_works = max(tables.works.count(), tables.work_info.count())
    classified = with_level_names(
        tables.work_info, tables.work_levels, [level], "inner"
    )
    # Nearly every work has one row, so sort-based partial aggregation would not shrink the shuffle.
    labels = (
        repartition_by_row_count(
            classified.withColumnRenamed("id_work", "work_id"), n_works, "work_id"
        )
        .groupBy("work_id")
        .agg(
            F.when(
                F.min(level.column) == F.max(level.column), F.min(level.column)
            ).alias("label")
        )
    )
    works = tables.works.select(F.col("id").alias("work_id"), "name").dropna()
    return repartition_by_row_count(works, n_works, "work_id").join(
        labels, "work_id", "left"
    )


@dataclass(frozen=True)
class NameClassifier:
    """Naive Bayes classifier over all word and number tokens in a name.

    Token-label weights are stored in the ``evidence`` DataFrame because the vocabulary grows with
    the data. Smoothing towards corpus frequencies keeps it sparse: a token never seen with a
    label has zero weight for it and needs no row.
    """

    evidence: DataFrame
    commonest_label: str | None

    @classmethod
    def fit(cls, examples: DataFrame) -> "NameClassifier":
        """Fit on rows with a ``name`` and a ``label``."""
        name_counts = examples.groupBy("name", "label").count()
        # Append a null sentinel token to each name to count the works per label.
        tokens = F.array_append(
            distinct_tokens(F.col("name")), F.lit(None).cast("string")
        )
        counts = materialize(
            name_counts.withColumn("word", F.explode(tokens))
            .groupBy("label", "word")
            .agg(F.sum("count").alias("n"))
        )
        is_token = F.col("word").isNotNull()
        n = F.col("n")
        label_stats, metrics = materialize_with_metrics(
            counts.groupBy("label").agg(
                F.sum(F.when(~is_token, n)).alias("n_works"),
                F.sum(F.when(is_token, n)).alias("label_words"),
            ),
            n_words=F.sum("label_words"),
            commonest=max_by_weight("label", "n_works"),
        )
        corpus_freqs = counts.groupBy("word").agg(
            (F.sum(n) / F.lit(metrics["n_words"])).alias("usual")
        )
        odds = (
            (1 - _NOISE_SHARE)
            / _NOISE_SHARE
            * n
            / F.col("label_words")
            / F.col("usual")
        )
        support = (n - _MARK_DISCOUNT) / F.col("n_works")
        reliability = F.when(F.col("word").rlike(r"\p{L}{3}"), 1.0).otherwise(
            support * support
        )
        weight = (reliability * F.log1p(odds)).alias("weight")
        token_weights = (
            splittable_join(counts, corpus_freqs, "word")
            .join(label_stats, "label")
            .select("word", "label", weight, F.log("n_works").alias("prior"))
        )
        return cls(materialize(token_weights), metrics["commonest"])

    def predict(self, works: DataFrame) -> DataFrame:
        """Add the ``predicted`` label for each ``name``, scoring each distinct token list once."""
        tokenized = materialize(
            works.withColumn("_wording", distinct_tokens(F.col("name")))
        )
        predictions = self._best_labels(tokenized.select("_wording").distinct()).hint(
            "merge"
        )
        predicted = F.coalesce("predicted", F.lit(self.commonest_label))
        return splittable_join(tokenized, predictions, "_wording", "left").select(
            *works.columns, predicted.alias("predicted")
        )

    def _best_labels(self, token_lists: DataFrame) -> DataFrame:
        """Predict a label for each ``_wording`` with a known token; ties go to the smallest label.

        A drawing reference has a weight for nearly every label, so scores are summed within a task
        instead of exploded into rows. Weights for the tokens with the most labels are broadcast in
        a size-limited matrix. The remaining sparse weights are supplied by the join.
        """
        spark = token_lists.sparkSession
        label_priors = sorted(
            self.evidence.select("label", "prior").distinct().collect()
        )
        labels = [label for label, _ in label_priors]
        priors = np.array([prior for _, prior in label_priors])
        labels_per_token = (
            self.evidence.groupBy("word").count().orderBy(F.desc("count"), "word")
        )
        top_tokens = [
            token
            for token, _ in labels_per_token.take(
                _SHARED_WEIGHTS // max(len(labels), 1)
            )
        ]
        label_index = create_local_dataframe(
            spark, enumerate(labels), schema(column=INT, label=STRING)
        )
        token_index = create_local_dataframe(
            spark, enumerate(top_tokens), schema(row=INT, word=STRING)
        )
        indexed_weights = self.evidence.join(F.broadcast(label_index), "label").join(
            F.broadcast(token_index), "word", "left"
        )
        cells = indexed_weights.select("row", "column", "weight").dropna().toArrow()
        matrix = np.zeros((len(top_tokens), len(labels)))
        matrix[cells["row"].to_numpy(), cells["column"].to_numpy()] = cells[
            "weight"
        ].to_numpy()
        broadcast_matrix = spark.sparkContext.broadcast(matrix)

        def predict_label(row_indices: list[int], sparse_weights: list[dict]) -> str:
            scores = broadcast_matrix.value[row_indices].sum(axis=0)
            for entry in sparse_weights:
                scores[entry["column"]] += entry["weight"]
            return labels[
                np.where(scores > 0, (scores + priors).round(9), -np.inf).argmax()
            ]

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_labels = map(
                    predict_label, batch["rows"].to_pylist(), batch["votes"].to_pylist()
                )
                predicted = pa.array(list(batch_labels), pa.string())
                yield pa.record_batch(
                    {"_wording": batch["_wording"], "predicted": predicted}
                )

        sparse_entry = F.when(F.isnull("row"), F.struct("column", "weight"))
        token_lookup = indexed_weights.groupBy("word", "row").agg(
            F.collect_list(sparse_entry).alias("votes")
        )
        matched_tokens = splittable_join(
            token_lists.withColumn("word", F.explode("_wording")),
            broadcast_if_small(token_lookup),
            "word",
        )
        return (
            repartition_for_compute(matched_tokens, "_wording")
            .groupBy("_wording")
            .agg(
                F.sort_array(F.collect_list("row")).alias("rows"),
                F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"),
            )
            .mapInArrow(predict_batches, "_wording array<string>, predicted string")
        )
