"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the graph's size rather than with its diameter, and no
step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.plans.joins import splittable_join
from siteledger.plans.scratch import materialize, materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Root nodes have no output row.
    """
    src, dst = edges.columns
    # Orient each edge from its larger endpoint (node) to its smaller endpoint (candidate root).
    directed_edges = materialize(
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )
    while True:
        contracted, metrics = materialize_with_metrics(
            _small_star(_large_star(directed_edges.drop("moved"))),
            n_moved=F.count_if("moved"),
        )
        release(directed_edges)
        directed_edges = contracted
        if not metrics["n_moved"]:
            return directed_edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbour, if that is smaller than the root."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return splittable_join(edges, min_neighbours, "root", "left").select(
        "node",
        F.coalesce("smallest", "root").alias("root"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other candidate roots to its smallest candidate root."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    is_extra_root = F.col("root") != F.col("smallest")
    return (
        splittable_join(edges, min_neighbours, "node")
        .select(
            F.when(is_extra_root, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("smallest").alias("root"),
            (F.col("moved") | is_extra_root).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
