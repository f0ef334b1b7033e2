"""Cross-site pattern mining: co-occurrence and start order of work types."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import empty_array
from siteledger.model import Level
from siteledger.operators.facts import day_sets, since
from siteledger.plans.joins import splittable_join, repartition_for_compute
from siteledger.plans.scratch import materialize, materialize_with_count

#: Maximum works per tile. A tile is compared with the site's other works within a single task.
_WORKS_PER_TILE = 64


def mine_frequent_itemsets(
    works: DataFrame, min_support: Fraction = Fraction(1, 200), min_days: int = 10
) -> DataFrame:
    """Mine sets of two or more work types that frequently co-occur on a site day, as candidate pulls.

    ``exact_days`` counts the site days whose set of works equals the itemset.
    """
    transactions = day_sets(since(works), [Level.GRANULARY]).select(
        F.col("day_works").alias("works")
    )
    transactions, n_days = materialize_with_count(transactions)
    min_count = max(min_days, math.ceil(min_support * n_days))
    # Subtract 0.5 from the minimum count so floating-point rounding cannot shift the threshold.
    fp_growth = FPGrowth(
        itemsCol="works", minSupport=(min_count - 0.5) / max(n_days, min_count)
    )
    frequent_itemsets = (
        fp_growth.fit(transactions)
        .freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= min_count))
        .select(F.sort_array("items").alias("works"), F.col("freq").alias("n_days"))
    )
    exact_counts = transactions.groupBy("works").agg(F.count("*").alias("exact_days"))
    return (
        frequent_itemsets.withColumn("support", F.col("n_days") / n_days)
        .join(exact_counts, "works", "left")
        .fillna({"exact_days": 0})
    )


def mine_frequent_sequences(
    works: DataFrame, min_support: Fraction = Fraction(1, 50), min_sites: int = 4
) -> DataFrame:
    """Mine sequences of two or more work types, ordered by start date, that are frequent across sites.

    Patterns grow by one work per iteration, as in SPADE (Zaki, 2001): candidate "P, a, b" is generated
    only at sites where "P, a" and "P, b" are both frequent. Spark's ``PrefixSpan`` would also mine
    every subset of the works that start on the same day, which is exponential and unnecessary.
    """
    starts = materialize(_compute_work_spans(works).drop("finish"))
    n_sites = starts.select("object_id").distinct().count()
    min_count = max(min_sites, math.ceil(min_support * n_sites))
    candidates = starts.withColumn("prefix", empty_array("string"))
    pattern = F.array_append("prefix", F.col("work"))
    patterns_by_length = []
    while True:
        counts = candidates.groupBy("prefix", "work").agg(
            F.count("*").alias("n_objects")
        )
        frequent_patterns = counts.where(F.col("n_objects") >= min_count)
        prefix_groups, n_prefix_groups = materialize_with_count(
            splittable_join(candidates, frequent_patterns, ["work", "prefix"])
            .groupBy("object_id", "prefix")
            .agg(F.collect_list(F.struct("work", "start", "n_objects")).alias("steps"))
        )
        extensions = prefix_groups.select("*", F.inline("steps"))
        patterns_by_length.append(
            extensions.select(pattern.alias("works"), "n_objects")
        )
        if n_prefix_groups == 0:
            break
        candidates = (
            _explode_tiles(prefix_groups, "steps", "object_id", "prefix")
            .select("*", F.inline("tile"))
            .withColumn("next", F.explode("steps"))
            .where(F.col("next.start") > F.col("start"))
            .select("object_id", pattern.alias("prefix"), "next.work", "next.start")
        )
    patterns = (
        reduce(DataFrame.union, patterns_by_length)
        .where(F.size("works") > 1)
        .distinct()
    )
    return patterns.withColumn("support", F.col("n_objects") / n_sites)


def compute_precedence(works: DataFrame, min_sites: int = 3) -> DataFrame:
    """Compute start order and median lag in days for each pair of work types that share sites.

    The median requires every site's lag, so works must be paired within each site. They are first
    aggregated to one span per work type that occurs at ``min_sites`` or more sites, so pairs are
    bounded by catalogue size rather than row count. Large sites are split across tasks, and pairs
    are partially aggregated by lag before the shuffle.
    """
    spans = materialize(_compute_work_spans(works))
    frequent_works = spans.groupBy("work").count().where(F.col("count") >= min_sites)
    site_spans = (
        splittable_join(spans, frequent_works, "work", "left_semi")
        .groupBy("object_id")
        .agg(F.collect_list(F.struct("work", "start", "finish")).alias("spans"))
        .select("object_id", F.sort_array("spans").alias("spans"))
    )
    is_overlapping = (F.col("a.start") <= F.col("b.finish")) & (
        F.col("b.start") <= F.col("a.finish")
    )
    lag_counts = (
        _explode_tiles(site_spans, "spans", "object_id")
        .select("spans", F.explode("tile").alias("a"))
        .select("a", F.explode("spans").alias("b"))
        .where(F.col("a.work") < F.col("b.work"))
        .groupBy(
            F.col("a.work").alias("work_a"),
            F.col("b.work").alias("work_b"),
            F.datediff("b.start", "a.start").alias("lag"),
        )
        .agg(
            F.count("*").alias("n_sites"),
            F.count_if(is_overlapping).alias("n_overlapping"),
        )
    )
    lag, n_sites = F.col("lag"), F.col("n_sites")
    return (
        lag_counts.groupBy("work_a", "work_b")
        .agg(
            F.sum(n_sites).alias("n_objects"),
            F.sum(F.when(lag > 0, n_sites).otherwise(0)).alias("a_first"),
            F.sum(F.when(lag < 0, n_sites).otherwise(0)).alias("b_first"),
            F.sum("n_overlapping").alias("n_overlapping"),
            F.percentile(lag, 0.5, n_sites).alias("median_lag"),
        )
        .where(F.col("n_objects") >= min_sites)
    )


def _explode_tiles(df: DataFrame, array_column: str, *partition_keys: str) -> DataFrame:
    """Emit one row per ``tile`` (slice) of ``array_column``, repartitioned across all tasks."""
    tile_starts = F.explode(
        F.sequence(F.lit(1), F.size(array_column), F.lit(_WORKS_PER_TILE))
    )
    repartitioned = repartition_for_compute(
        df.withColumn("tile", tile_starts), *partition_keys, "tile"
    )
    return repartitioned.withColumn(
        "tile", F.slice(array_column, F.col("tile"), _WORKS_PER_TILE)
    )


def _compute_work_spans(works: DataFrame) -> DataFrame:
    return (
        since(works)
        .where(F.col("granulary_name").isNotNull())
        .groupBy("object_id", F.col("granulary_name").alias("work"))
        .agg(F.min("date").alias("start"), F.max("date").alias("finish"))
    )
