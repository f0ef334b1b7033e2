"""Approximate nearest-neighbour search over each site's set of typical works.

The search uses an LSH forest (Bawa et al., 2005). Each tree partitions the distinct work sets by
MinHash value and recursively splits oversized branches until every leaf is small. Each leaf is
searched by brute force, and the top candidates from all trees are merged. The cost is linear in the
number of distinct sets. Similarities are exact, but neighbours that never share a leaf are missed.
"""

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import sorted_set
from siteledger.plans.joins import splittable_join, repartition_for_compute
from siteledger.plans.ranking import top_n_per_group
from siteledger.plans.scratch import materialize, materialize_with_metrics

#: Sets that match on this many MinHash values are near-duplicates and interchangeable as
#: neighbours, so a branch that is still oversized at this depth is split uniformly at random.
_MINHASH_DEPTH = 10


def find_similar_sites(
    works: DataFrame,
    count: int = 5,
    threshold: float = 0.5,
    n_trees: int = 8,
    leaf_size: int = 512,
) -> DataFrame:
    """Return up to ``count`` neighbours per site with Jaccard similarity of at least ``threshold``.

    More trees or larger leaves improve recall, at proportional cost. Each task holds one leaf in
    memory at a time: at most ``leaf_size`` sets of catalogue names.
    """
    sites = materialize(
        works.where(F.col("granulary_name").isNotNull())
        .groupBy("object_id")
        .agg(sorted_set("granulary_name").alias("works"))
    )
    # Sites with identical sets tie and the lowest id wins, so only keep each set's lowest ids.
    work_sets = materialize(
        top_n_per_group(sites, ["works"], ["object_id"], count + 1)
        .groupBy("works")
        .agg(
            F.min("object_id").alias("set_id"),
            F.collect_list("object_id").alias("members"),
        )
    )
    matches = _search_leaves(
        _build_lsh_forest(work_sets, n_trees, leaf_size), count + 1, threshold
    )
    ranked = sorted_set(F.struct((-F.col("similarity")).alias("rank"), "neighbour_id"))
    top_matches = matches.groupBy("set_id").agg(
        F.slice(ranked, 1, count + 1).alias("offers")
    )
    matches_by_set = work_sets.join(top_matches, "set_id").select("works", "offers")
    neighbours = F.filter(
        "offers", lambda match: match["neighbour_id"] != F.col("object_id")
    )
    return (
        splittable_join(sites, matches_by_set, "works")
        .select(
            "object_id",
            F.posexplode(F.slice(neighbours, 1, count)).alias("place", "offer"),
        )
        .select(
            "object_id",
            (F.col("place") + 1).alias("position"),
            "offer.neighbour_id",
            (-F.col("offer.rank")).alias("similarity"),
        )
    )


def _build_lsh_forest(work_sets: DataFrame, n_trees: int, leaf_size: int) -> DataFrame:
    """Assign each set to one ``branch`` per tree, with at most ``leaf_size`` sets per branch."""
    to_split = work_sets.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(n_trees)))
    )
    leaves = []
    for depth in itertools.count():
        if depth < _MINHASH_DEPTH:
            bucket = F.array_min(
                F.transform("works", lambda work: F.xxhash64("branch", work))
            )
        else:
            bucket = F.pmod(
                F.xxhash64("branch", "set_id"), F.ceil(2 * F.col("size") / leaf_size)
            )
        assigned = to_split.select(
            *work_sets.columns, F.xxhash64("branch", bucket).alias("branch")
        )
        sizes = assigned.groupBy("branch").agg(F.count("*").alias("size"))
        assigned, metrics = materialize_with_metrics(
            splittable_join(
                assigned, sizes.where(F.col("size") > leaf_size), "branch", "left"
            ),
            n_crowded=F.count("size"),
        )
        leaves.append(assigned.where(F.col("size").isNull()))
        to_split = assigned.where(F.col("size").isNotNull())
        if not metrics["n_crowded"]:
            return reduce(DataFrame.union, leaves)


def _search_leaves(leaves: DataFrame, count: int, threshold: float) -> DataFrame:
    """Find the ``count`` most similar sites for each set in each leaf, including its own sites."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def search_leaf(leaf: pa.Table) -> pa.Table:
        works = leaf["works"].combine_chunks()
        names = works.flatten().dictionary_encode()
        has_work = np.zeros((len(works), len(names.dictionary)), dtype=np.float32)
        has_work[works.value_parent_indices().to_numpy(), names.indices.to_numpy()] = 1
        intersection = (has_work @ has_work.T).astype(np.float64)
        sizes = intersection.diagonal()
        set_similarity = intersection / (sizes[:, None] + sizes[None, :] - intersection)

        members = leaf["members"].combine_chunks()
        site_ids = members.flatten().to_numpy()
        id_order = np.argsort(site_ids)
        site_similarity = set_similarity[
            :, members.value_parent_indices().to_numpy()[id_order]
        ]
        nearest = np.argsort(-site_similarity, axis=1, kind="stable")[:, :count]
        similarity = np.take_along_axis(site_similarity, nearest, axis=1)
        rows, cols = np.nonzero(similarity >= threshold)
        return pa.table(
            {
                "set_id": leaf["set_id"].to_numpy()[rows],
                "neighbour_id": site_ids[id_order][nearest[rows, cols]],
                "similarity": similarity[rows, cols],
            }
        )

    return (
        repartition_for_compute(leaves.drop("size"), "branch")
        .groupBy("branch")
        .applyInArrow(
            search_leaf, "set_id bigint, neighbour_id bigint, similarity double"
        )
    )
