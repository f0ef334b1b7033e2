"""Fuzzy matching of raw work names to the catalogue, tolerant of typos, punctuation and word order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import max_by_weight, jaccard
from siteledger.functions.text import letter_trigrams, normalize_wording
from siteledger.plans.joins import (
    broadcast_if_small,
    splittable_join,
    repartition_for_compute,
)
from siteledger.plans.scratch import materialize


def suggest_names(
    names: DataFrame, candidates: DataFrame, threshold: float = 0.4
) -> DataFrame:
    """Match each distinct ``name`` to the candidate with the highest character trigram similarity.

    ``suggestion`` and its Jaccard ``similarity`` are null if no candidate reaches ``threshold``.
    The search is exact. It runs once per distinct normalized name, using an inverted index of
    candidate trigrams and a length filter to prune candidates that cannot reach the threshold.
    """
    normalized_names = materialize(_with_normalized_name(names))
    trigram_index = _with_trigrams(_with_normalized_name(candidates)).select(
        F.explode("trigrams").alias("trigram"),
        F.col("name").alias("suggestion"),
        F.col("size").alias("candidate_size"),
    )
    size = F.col("size")
    candidate_size = F.col("candidate_size")
    similarity_upper_bound = jaccard(
        F.least(size, candidate_size), size, candidate_size
    )
    best_matches = (
        repartition_for_compute(
            _with_trigrams(normalized_names.select("wording").distinct()),
            "wording",
            "size",
        )
        .select("wording", size, F.explode("trigrams").alias("trigram"))
        .join(broadcast_if_small(trigram_index), "trigram")
        .where(similarity_upper_bound >= threshold)
        .groupBy("wording", size, "suggestion", candidate_size)
        .agg(jaccard(F.count("*"), size, candidate_size).alias("similarity"))
        .where(F.col("similarity") >= threshold)
        .groupBy("wording", size)
        .agg(
            max_by_weight("suggestion", "similarity").alias("suggestion"),
            F.max("similarity").alias("similarity"),
        )
    )
    return splittable_join(normalized_names, best_matches, "wording", "left").drop(
        "wording", "size"
    )


def _with_normalized_name(names: DataFrame) -> DataFrame:
    return (
        names.select("name")
        .dropna()
        .distinct()
        .withColumn("wording", normalize_wording(F.col("name")))
    )


def _with_trigrams(normalized_names: DataFrame) -> DataFrame:
    with_trigrams = normalized_names.withColumn("trigrams", letter_trigrams("wording"))
    return with_trigrams.withColumn("size", F.size("trigrams"))
