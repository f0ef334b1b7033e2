"""Historical coverage of pulls: covering days and sites, nearest matches and miss reasons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import (
    empty_array,
    max_by_weight,
    is_subset,
    jaccard,
    sorted_set,
)
from siteledger.model import SITE_DAY_KEYS, LEVEL_COLUMNS, Level
from siteledger.operators.facts import count_day_sets, day_sets
from siteledger.operators.pulls import join_matching_pulls, get_pull_sets
from siteledger.plans.containment import containment_join, set_key
from siteledger.plans.joins import splittable_join
from siteledger.plans.ranking import top_n_per_group
from siteledger.plans.scratch import materialize

_NAME_KEYS = ["name_level", "name"]


def covering_days(works: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the site days that contain all works of a pull, with any extras in ``other_works``.

    Each distinct set is tested once, regardless of how many days share it. The number of pulls
    can be as large as the number of sets.
    """
    days = materialize(with_set_key(day_sets(works)))
    return join_covering_days(days, find_covering_sets(days, pulls))


def with_set_key(work_sets: DataFrame) -> DataFrame:
    """Add ``whole``, a compact key derived from ``name_level`` and ``day_works``."""
    return work_sets.withColumn("whole", set_key("name_level", "day_works"))


def find_covering_sets(work_sets: DataFrame, pulls: DataFrame) -> DataFrame:
    """Pair each ``pull_id`` and its ``works`` with the key (``whole``) of every superset."""

    def prefix_with_level(column: str) -> Column:
        return F.transform(column, lambda name: F.concat_ws(" ", "name_level", name))

    pull_sets = get_pull_sets(pulls)
    pairs = containment_join(
        pull_sets.select("pull_id", prefix_with_level("works")),
        work_sets.select("whole", prefix_with_level("day_works")).distinct(),
    )
    return splittable_join(
        pairs.toDF("pull_id", "whole"), pull_sets.drop("name_level"), "pull_id"
    )


def join_covering_days(days: DataFrame, covering_sets: DataFrame) -> DataFrame:
    """Compute `covering_days` by joining keyed day sets to the output of `find_covering_sets`."""
    other_works = F.array_except("day_works", "works")
    return splittable_join(days, covering_sets, "whole").select(
        "pull_id",
        *SITE_DAY_KEYS,
        other_works.alias("other_works"),
        (F.size("day_works") == F.size("works")).alias("is_exact"),
    )


def find_days_with_other_works(
    works: DataFrame, names: Sequence[str], level: Level
) -> DataFrame:
    """Return the site days with a work not in ``names``, ignoring null names at ``level``."""
    other_works = works.where(
        F.col(level.column).isNotNull() & ~F.col(level.column).isin(list(names))
    )
    return other_works.select(*SITE_DAY_KEYS).dropna().distinct()


def find_covering_sites(works: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the sites that performed every work of a pull, not necessarily on the same date.

    ``covered_on`` is the date by which all of the works had occurred, and ``n_days`` counts the
    dates with at least one. Before the join with the pulls, rows are pre-aggregated to distinct
    dates per site and name, so each array is bounded by the number of calendar days.
    """
    pull_names = _explode_pull_names(pulls)
    occurrences = works.where(F.col("date").isNotNull()).unpivot(
        list(SITE_DAY_KEYS), list(LEVEL_COLUMNS), *_NAME_KEYS
    )
    dates = (
        splittable_join(occurrences, pull_names, _NAME_KEYS, "left_semi")
        .groupBy("object_id", *_NAME_KEYS)
        .agg(F.collect_set("date").alias("dates"))
    )
    return (
        dates.join(pull_names, _NAME_KEYS)
        .groupBy("pull_id", "object_id")
        .agg(
            (F.count("*") == F.max(F.size("works"))).alias("has_all"),
            F.min(F.array_min("dates")).alias("first_date"),
            F.max(F.array_min("dates")).alias("covered_on"),
            F.max(F.array_max("dates")).alias("last_date"),
            F.size(F.array_distinct(F.flatten(F.collect_list("dates"))))
            .cast("bigint")
            .alias("n_days"),
        )
        .where("has_all")
        .drop("has_all")
    )


def explain_misses(works: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return a ``reason`` for each pull that has no exact day.

    The reason is one of "empty", "unseen_name", "never_together" or "never_alone".
    ``covering_days`` counts the days that contain all of the pull's works.
    """
    return explain_misses_from_counts(count_day_sets(works), pulls)


def explain_misses_from_counts(set_counts: DataFrame, pulls: DataFrame) -> DataFrame:
    """Compute `explain_misses` from the output of `count_day_sets`."""
    covers_pull = (F.col("name") == F.get("works", 0)) & is_subset("works", "day_works")
    match_stats = (
        _join_on_shared_names(set_counts, pulls)
        .groupBy("pull_id", "name")
        .agg(
            F.sum(F.when(covers_pull, F.col("n_days"))).alias("n_days"),
            F.bool_or(F.col("works") == F.col("day_works")).alias("matched"),
        )
        .groupBy("pull_id")
        .agg(
            F.collect_list("name").alias("seen"),
            F.sum("n_days").alias("covering_days"),
            F.bool_or("matched").alias("matched"),
        )
    )
    misses = (
        get_pull_sets(pulls)
        .join(match_stats, "pull_id", "left")
        .fillna({"covering_days": 0, "matched": False})
        .where(~F.col("matched"))
        .withColumn(
            "unseen_works", F.coalesce(F.array_except("works", "seen"), "works")
        )
    )
    reason = (
        F.when(F.size("works") == 0, "empty")
        .when(F.size("unseen_works") > 0, "unseen_name")
        .when(F.col("covering_days") == 0, "never_together")
        .otherwise("never_alone")
    )
    return misses.select(
        "pull_id", reason.alias("reason"), "unseen_works", "covering_days"
    )


def nearest_sets(works: DataFrame, pulls: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each pull's ``top_n`` day sets by Jaccard similarity, breaking ties by most days."""
    return find_nearest_sets_from_counts(count_day_sets(works), pulls, top_n)


def find_nearest_sets_from_counts(
    set_counts: DataFrame, pulls: DataFrame, top_n: int = 3
) -> DataFrame:
    """Compute `nearest_sets` from the output of `count_day_sets`."""
    shared_works = F.array_intersect("works", "day_works")
    similarity = jaccard(F.size(shared_works), F.size("works"), F.size("day_works"))
    candidates = (
        _join_on_shared_names(set_counts, pulls)
        .where(F.col("name") == F.array_min(shared_works))
        .select("pull_id", "day_works", similarity.alias("similarity"), "n_days")
    )
    order_by = [F.desc("similarity"), F.desc("n_days"), "day_works"]
    return top_n_per_group(candidates, ["pull_id"], order_by, top_n).select(
        "pull_id", "position", "day_works", "similarity", "n_days"
    )


def evaluate_level_fallback(works: DataFrame, pulls: DataFrame) -> DataFrame:
    """Count exact days for processed-level pulls, both as given and at the granulary level."""
    fine_level = Level.PROCESSED
    coarse_level = Level.GRANULARY
    original_pulls = get_pull_sets(pulls).where(
        F.col("name_level") == fine_level.column
    )
    translated_pulls = _translate_pulls(works, original_pulls, fine_level, coarse_level)
    matches = join_matching_pulls(
        count_day_sets(works, [fine_level, coarse_level]),
        original_pulls.unionByName(translated_pulls),
        "right",
    )

    def max_at_level(level: Level, column: str) -> Column:
        return F.max(F.when(F.col("name_level") == level.column, F.col(column)))

    return matches.groupBy("pull_id").agg(
        max_at_level(coarse_level, "day_works").alias("granulary_works"),
        F.coalesce(max_at_level(fine_level, "n_days"), F.lit(0)).alias("exact_days"),
        F.coalesce(max_at_level(coarse_level, "n_days"), F.lit(0)).alias(
            "fallback_days"
        ),
    )


def _translate_pulls(
    works: DataFrame, pulls: DataFrame, source: Level, target: Level
) -> DataFrame:
    """Map each work to its most frequent ``target`` name in the view.

    A pull with any unmapped work gets an empty ``works`` array.
    """
    name_lookup = (
        works.groupBy(
            F.col(source.column).alias("name"), F.col(target.column).alias("target")
        )
        .count()
        .dropna()
        .groupBy("name")
        .agg(max_by_weight("target", "count").alias("target"))
    )
    translations = F.when(F.count("target") == F.count("*"), sorted_set("target"))
    return (
        pulls.select("pull_id", F.explode_outer("works").alias("name"))
        .join(name_lookup, "name", "left")
        .groupBy("pull_id")
        .agg(translations.otherwise(empty_array("string")).alias("works"))
        .withColumn("name_level", F.lit(target.column))
    )


def _explode_pull_names(pulls: DataFrame) -> DataFrame:
    return get_pull_sets(pulls).withColumn("name", F.explode("works"))


def _join_on_shared_names(work_sets: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return one row per day set, pull and ``name`` common to both."""
    return work_sets.withColumn("name", F.explode("day_works")).join(
        _explode_pull_names(pulls), _NAME_KEYS
    )
