"""Data quality checks for work names: mapping conflicts, spelling variants and name families."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import max_by_weight
from siteledger.functions.text import normalize_text
from siteledger.model import LEVEL_COLUMNS
from siteledger.plans.components import connected_components
from siteledger.plans.joins import splittable_join
from siteledger.plans.scratch import materialize

#: Name columns of a classified work, ordered from the finest level to the coarsest.
_FINE_TO_COARSE = ("name", *LEVEL_COLUMNS)


def find_mapping_conflicts(classified_works: DataFrame) -> DataFrame:
    """Find the names that map to several names at the next coarser level.

    ``main_target`` is the target name with the most distinct works.
    """
    level_mappings = [
        F.struct(
            F.lit(from_level).alias("from_level"),
            F.col(from_level).alias("from_name"),
            F.col(to_level).alias("target"),
        )
        for from_level, to_level in pairwise(_FINE_TO_COARSE)
    ]
    return (
        classified_works.select("id_work", F.inline(F.array(*level_mappings)))
        .dropna()
        .groupBy("from_level", "from_name", "target")
        .agg(F.count_distinct("id_work").alias("weight"))
        .groupBy("from_level", "from_name")
        .agg(
            F.count("*").alias("n_targets"),
            max_by_weight("target", "weight").alias("main_target"),
            F.max("weight").alias("main_works"),
            (F.max("weight") / F.sum("weight")).alias("main_share"),
        )
        .where(F.col("n_targets") > 1)
    )


def find_spelling_variants(works: DataFrame) -> DataFrame:
    """Group the raw names that differ only in case, whitespace or Unicode composition.

    ``preferred`` is the spelling used by the most works.
    """
    spellings = materialize(
        works.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count("*").alias("n_works"))
        .withColumn("folded", normalize_text(F.col("name")))
    )
    variant_groups = (
        spellings.where(F.col("folded") != "")
        .groupBy("folded")
        .agg(
            max_by_weight("name", "n_works").alias("preferred"),
            F.count("*").alias("n_spellings"),
        )
        .where(F.col("n_spellings") > 1)
    )
    return splittable_join(spellings, variant_groups, "folded").select(
        "name", "folded", "n_works", "preferred"
    )


def find_name_families(classified_works: DataFrame) -> DataFrame:
    """Group raw, processed and granulary names by connected component of the classification graph.

    The number of raw names grows with the data, but they link only to catalogue names. Each is
    therefore replaced by one of its catalogue names (``anchor``), so the iterative connected
    components algorithm runs on catalogue names only.
    """
    raw, processed, granulary = map(_graph_node, _FINE_TO_COARSE[:3])
    edges = materialize(
        classified_works.select(
            F.explode(F.array_compact(F.array(raw, processed, granulary))).alias(
                "node"
            ),
            F.coalesce(granulary, processed).alias("entry"),
        ).distinct()
    )
    node_anchors = edges.groupBy("node").agg(F.min("entry").alias("anchor"))
    catalogue_edges = splittable_join(edges, node_anchors, "node").select(
        "entry", "anchor"
    )
    components = connected_components(catalogue_edges).toDF("anchor", "root")
    members = node_anchors.join(components, "anchor", "left").select(
        "node", F.coalesce("root", "anchor", "node").alias("root")
    )
    families = members.groupBy("root").agg(
        F.min("node").alias("head"), F.count("*").alias("size")
    )
    return splittable_join(members, families, "root").select(
        "node.name_level",
        "node.name",
        F.col("head.name_level").alias("family_level"),
        F.col("head.name").alias("family_name"),
        F.col("size").alias("family_size"),
    )


def _graph_node(column: str) -> Column:
    node = F.struct(F.lit(column).alias("name_level"), F.col(column).alias("name"))
    return F.when(F.col(column) != "", node)
