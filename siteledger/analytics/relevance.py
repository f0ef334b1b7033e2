"""Personalised PageRank for ranking sites by relevance to a set of seed works.

Sites and work types form a bipartite graph, weighted by working days. With ``W`` the edge weights
and ``Ds`` and ``Dw`` the weighted degrees of sites and works, the site scores are
proportional to ``W x``, where

    (Dw - follow ** 2 * W' inv(Ds) W) x = seeds

and ``follow`` is the probability that the random walk follows an edge. ``x`` has one entry per work.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.operators.facts import since
from siteledger.plans.joins import splittable_join
from siteledger.plans.scratch import materialize, materialize_with_metrics, release

#: Floating-point error prevents the residual from converging much below this value.
_MIN_TOLERANCE = 1e-13


def rank_sites(
    works: DataFrame,
    seeds: Sequence[str],
    restart: float = 0.15,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Score each site by its visit probability in a random walk with restart from ``seeds``.

    Scores sum to 1. Sites unreachable from the seeds score 0, and the result is empty if no seed occurs.
    ``x`` stays in a DataFrame at any scale. It is solved by Richardson iteration with momentum, which
    shrinks the residual about threefold per iteration, until it is at most ``tolerance * n_seeds``.
    """
    if not 0 < restart <= 1 or tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"restart must be in (0, 1], and tolerance at least {_MIN_TOLERANCE}"
        )
    edges = materialize(
        since(works)
        .where(F.col("granulary_name").isNotNull())
        .groupBy("object_id", F.col("granulary_name").alias("work"))
        .agg(F.count_distinct("date").cast("double").alias("weight"))
    )
    seed_indicator = F.col("work").isin(list(seeds)).cast("double")
    state, initial_metrics = materialize_with_metrics(
        edges.groupBy("work")
        .agg(F.sum("weight").alias("degree"))
        .withColumns({"x": seed_indicator / F.col("degree"), "step": F.lit(0.0)}),
        n_seeds=F.sum(seed_indicator),
    )
    if not initial_metrics["n_seeds"]:
        return edges.select("object_id", F.lit(0.0).alias("score")).where(F.lit(False))

    # Optimal step size and momentum for a system with eigenvalues in [1 - damping, 1].
    damping = (1 - restart) ** 2
    sqrt_min_eig = math.sqrt(1 - damping)
    step_size = 4 / (1 + sqrt_min_eig) ** 2
    momentum = ((1 - sqrt_min_eig) / (1 + sqrt_min_eig)) ** 2
    residual = (
        seed_indicator + damping * F.col("returned") - F.col("degree") * F.col("x")
    )
    step = step_size * residual / F.col("degree") + momentum * F.col("step")
    while True:
        updated_state = state.join(_propagate_scores(edges, state), "work").withColumns(
            {"x": F.col("x") + step, "step": step, "residual": residual}
        )
        next_state, metrics = materialize_with_metrics(
            updated_state.drop("returned"),
            residual=F.sum(F.abs("residual")),
            mass=F.sum(F.col("degree") * F.greatest("x", F.lit(0.0))),
        )
        release(state)
        state = next_state
        if metrics["residual"] <= tolerance * initial_metrics["n_seeds"]:
            break
    raw_score = F.sum(F.col("weight") * F.greatest("x", F.lit(0.0)))
    edges_by_site = splittable_join(edges, state, "work").groupBy("object_id")
    return edges_by_site.agg((raw_score / metrics["mass"]).alias("score"))


def _propagate_scores(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Compute ``W' inv(Ds) W x``. Each site's window partition has one row per work type."""
    site_window = Window.partitionBy("object_id")
    weighted_mean = F.sum(F.col("weight") * F.col("x")).over(site_window) / F.sum(
        "weight"
    ).over(site_window)
    return (
        splittable_join(edges, state.select("work", "x"), "work")
        .select("work", (F.col("weight") * weighted_mean).alias("returned"))
        .groupBy("work")
        .agg(F.sum("returned").alias("returned"))
    )
