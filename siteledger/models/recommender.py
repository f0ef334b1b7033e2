"""Recommend machine types for a new site based on its works."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import constant_array
from siteledger.plans.joins import splittable_join
from siteledger.plans.ranking import top_n_per_group
from siteledger.plans.scratch import materialize


def get_names_by_site(view: DataFrame, column: str) -> DataFrame:
    """Return each site's distinct granulary names in a view, aliased as ``column``."""
    return (
        view.select("object_id", F.col("granulary_name").alias(column))
        .dropna()
        .distinct()
    )


@dataclass(frozen=True)
class ResourceRecommender:
    """Noisy-OR model: each work independently requires a machine type with a learned probability.

    Types are ranked by the probability that at least one work requires them. The ``popular``
    types pad the list when a site's works yield too few candidates.
    """

    calls: DataFrame
    popular: list[str]

    @classmethod
    def fit(
        cls, works: DataFrame, resources: DataFrame, top_n: int = 5
    ) -> "ResourceRecommender":
        """Fit on each site's ``work`` and ``resource_kind`` values to recommend ``top_n`` types.

        Both inputs come from `get_names_by_site`, so catalogue sizes bound the rows per site.
        """
        site_resources = resources.groupBy("object_id").agg(
            F.collect_list("resource_kind").alias("kinds")
        )
        cooccurrences = (
            works.join(site_resources, "object_id")
            .select("work", F.explode("kinds").alias("resource_kind"))
            .groupBy("work", "resource_kind")
            .count()
        )
        site_counts = works.groupBy("work").agg(F.count("*").alias("n_sites"))
        probability = F.col("count") / (F.col("n_sites") + 1)
        weights = cooccurrences.join(site_counts, "work").select(
            "work", "resource_kind", (-F.log1p(-probability)).alias("urge")
        )
        popular = (
            resources.join(works, "object_id", "left_semi")
            .groupBy("resource_kind")
            .count()
            .orderBy(F.desc("count"), "resource_kind")
            .take(top_n)
        )
        return cls(materialize(weights), [row["resource_kind"] for row in popular])

    def recommend(self, works: DataFrame) -> DataFrame:
        """Return ranked machine types for each site in ``works``; ``position`` 1 is the best."""
        candidates = splittable_join(works, self.calls, "work").drop("work")
        popular = F.posexplode(constant_array(self.popular, "string"))
        fallbacks = works.select("object_id").distinct()
        fallbacks = fallbacks.select("*", popular.alias("popularity", "resource_kind"))
        scores = (
            candidates.unionByName(fallbacks, allowMissingColumns=True)
            .groupBy("object_id", "resource_kind")
            .agg(
                F.round(F.sum("urge"), 9).alias("urge"),
                F.min("popularity").alias("popularity"),
            )
        )
        order = [
            F.desc_nulls_last("urge"),
            F.asc_nulls_last("popularity"),
            "resource_kind",
        ]
        recommendations = top_n_per_group(
            scores, ["object_id"], order, len(self.popular)
        )
        return recommendations.select("object_id", "position", "resource_kind")
