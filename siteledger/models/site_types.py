"""Cluster sites into types by their distribution of trades."""

from itertools import accumulate

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import constant_array
from siteledger.model import schema
from siteledger.plans.joins import splittable_join
from siteledger.plans.ranking import with_global_row_number
from siteledger.plans.scratch import materialize, materialize_with_metrics
from siteledger.plans.vocabulary import collect_sorted


def build_trade_profiles(works: DataFrame) -> DataFrame:
    """Build a sparse ``profile`` per site, holding each trade's index (``slot``) and ``share``.

    Trades are indexed in name order. A profile stores only the trades present at its site, so it
    scales to any total number of trades.
    """
    counts = materialize(
        works.groupBy("object_id", F.col("typed_lvl2_name").alias("trade"))
        .count()
        .dropna()
    )
    trade_index = with_global_row_number(
        counts.select("trade").distinct(), "trade", "slot"
    )
    entries = F.sort_array(F.collect_list(F.struct("slot", "count")))
    by_site = splittable_join(counts, trade_index, "trade").groupBy("object_id")
    profile = F.transform(
        "entries",
        lambda entry: F.struct(
            entry["slot"].cast("int").alias("slot"),
            (entry["count"] / F.col("total")).alias("share"),
        ),
    )
    return by_site.agg(entries.alias("entries"), F.sum("count").alias("total")).select(
        "object_id", profile.alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, n_types: int = 6, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Return each site's ``cluster`` and the ``distance`` from its profile to the cluster mean.

    Keeps the best of ``restarts`` k-means runs. No cluster is empty if there are enough distinct
    profiles. Only the ``n_types`` centroids are stored as dense vectors.
    """
    profiles, metrics = materialize_with_metrics(
        profiles, last=F.max(F.array_max("profile.slot"))
    )
    features = _to_sparse_vector((metrics["last"] or 0) + 1)
    points = profiles.groupBy("profile").count().withColumn("features", features)
    points.persist()
    try:
        centroids = _fit_centroids(points, n_types, restarts, seed)
        means = _compute_cluster_means(points, centroids)
    finally:
        points.unpersist()
    clustered = profiles.withColumn("cluster", _nearest_centroid(centroids))
    distance = F.sqrt(_squared_distances(means)[F.col("cluster")])
    return clustered.select("object_id", "cluster", distance.alias("distance"))


def _to_sparse_vector(size: int) -> Column:
    """Convert the profile to an MLlib vector via JSON, the only way to build one in the JVM."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col("profile.slot").alias("indices"),
        F.col("profile.share").alias("values"),
    )
    return F.from_json(F.to_json(F.struct(fields.alias("v"))), schema(v=VectorUDT()))[
        "v"
    ]


def _fit_centroids(
    points: DataFrame, n_types: int, restarts: int, seed: int
) -> list[list[float]]:
    local_points = collect_sorted(points.select("profile", "features"), n_types)
    if local_points is not None:
        return sorted(row["features"].toArray().tolist() for row in local_points)
    k_means = KMeans(k=n_types, weightCol="count", maxIter=100)
    models = (k_means.setSeed(seed + run).fit(points) for run in range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    # K-means may leave a cluster empty. Reseed it with the profile farthest from its nearest mean.
    while len(means := _compute_cluster_means(points, centroids)) < n_types:
        farthest = points.orderBy(
            F.desc(F.array_min(_squared_distances(means)))
        ).first()
        centroids = [*means, farthest["features"].toArray().tolist()]
    return centroids


def _compute_cluster_means(
    points: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    mean = Summarizer.mean(F.col("features"), F.col("count").cast("double"))
    clusters = points.withColumn("cluster", _nearest_centroid(centroids)).groupBy(
        "cluster"
    )
    return [mean for _, mean in sorted(clusters.agg(vector_to_array(mean)).collect())]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    indexed_distances = F.transform(
        _squared_distances(centroids),
        lambda dist, index: F.struct(dist, index.alias("number")),
    )
    return F.array_min(indexed_distances)["number"]


def _squared_distances(centroids: list[list[float]]) -> Column:
    """Return the squared distance to each centroid, including trades absent from the profile."""
    # Sum sequentially in slot order, as below, so a profile's distance to itself is exactly 0.
    squared_norms = [
        max(accumulate(share * share for share in centroid)) for centroid in centroids
    ]

    def sum_squares(term) -> Column:
        return F.aggregate(
            "profile", F.lit(0.0), lambda acc, entry: acc + term(entry) * term(entry)
        )

    def squared_distance(centroid: Column, squared_norm: Column) -> Column:
        absent_sum = squared_norm - sum_squares(lambda entry: centroid[entry["slot"]])
        present_sum = sum_squares(
            lambda entry: entry["share"] - centroid[entry["slot"]]
        )
        return present_sum + F.greatest(absent_sum, F.lit(0.0))

    centroid_array = constant_array(centroids, "array<double>")
    return F.zip_with(
        centroid_array, constant_array(squared_norms, "double"), squared_distance
    )
