"""Comparison of schedule days with historical days that have the same works at other sites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.model import (
    SITE_DAY_KEYS,
    FACT_COLUMNS,
    LINE_KEYS,
    AnyLevel,
    Level,
    resolve_level,
)
from siteledger.operators.facts import day_sets
from siteledger.plans.containment import count_supersets, set_key
from siteledger.plans.joins import splittable_join
from siteledger.plans.quantiles import ordered_bucket
from siteledger.plans.scratch import materialize, materialize_with_count

#: Each total is ranked within its ``case`` in two pools: all sites (null site) and its own site.
_POOL_KEYS = ["case", "pool"]

#: Skew threshold: a ``case`` with more totals than this is ranked across multiple tasks.
_CROWDED_TOTALS = 1_000_000

_COUNT_COLUMNS = ("n_precedents", "n_lower", "n_higher")


def compare_days_to_history(
    schedules: DataFrame,
    history: DataFrame,
    level: AnyLevel = Level.PROCESSED,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compare each work's daily totals in ``schedules`` with their precedents in ``history``.

    Both inputs use the work view schema. Precedents are the same work's totals on other sites' days
    with the same set of works at ``level``. ``verdict`` is "unseen" if there are none, "above" or
    "below" if all differ by more than ``tolerance`` in the same direction, and "within" otherwise.

    To avoid a pairwise join of days, counts are the total's rank across all sites minus its rank
    within its own site. Both ranks come from a single shuffle; only skewed keys need more.
    """
    column = resolve_level(level).column
    query_totals = materialize(_compute_daily_totals(schedules, column))
    totals = query_totals.withColumns(
        {"asked": F.lit(True), "known": F.lit(history is schedules)}
    )
    if history is not schedules:
        history_totals = materialize(_compute_daily_totals(history, column))
        totals = totals.union(history_totals.select("*", F.lit(False), F.lit(True)))
    key_counts = totals.groupBy("case").count()
    skewed_keys, n_skewed_keys = materialize_with_count(
        key_counts.where(F.col("count") > _CROWDED_TOTALS)
    )
    precedent_counts = _count_precedents_by_case(
        totals.join(skewed_keys, "case", "left_anti"), tolerance
    )
    if n_skewed_keys:
        skewed_totals = totals.join(skewed_keys, "case", "left_semi")
        precedent_counts = precedent_counts.union(
            _count_precedents_by_bucket(
                skewed_totals.where("asked"), skewed_totals.where("known"), tolerance
            )
        )
    n_precedents = F.col("n_precedents")
    verdict = (
        F.when(n_precedents == 0, "unseen")
        .when(n_precedents == F.col("n_lower"), "above")
        .when(n_precedents == F.col("n_higher"), "below")
    )
    return precedent_counts.withColumn("verdict", verdict.otherwise("within"))


def find_day_set_precedents(
    schedules: DataFrame, history: DataFrame, level: AnyLevel = Level.PROCESSED
) -> DataFrame:
    """Match each site's day sets in ``schedules`` as pulls against the other sites in ``history``.

    Both inputs use the work view schema. Returns one row per site and set of ``works``, with its
    ``first_date`` and ``own_days`` at that site. ``covering_days`` counts other sites' days that
    contain all those works, ``covering_objects`` those sites, and ``exact_days`` the exact matches.

    Each distinct set is counted once across all sites, without a pairwise join to its precedents.
    """
    query_sets = materialize(summarise_site_day_sets(schedules, level))
    column_mapping = {"object_id": "owner", "works": "items", "own_days": "weight"}
    supersets = subsets = query_sets.withColumnsRenamed(column_mapping)
    if history is not schedules:
        supersets = materialize(
            summarise_site_day_sets(history, level)
        ).withColumnsRenamed(column_mapping)
    count_columns = ["covering_days", "covering_objects", "exact_days"]
    superset_counts = count_supersets(subsets, supersets).toDF(
        "set", "object_id", *count_columns
    )
    return (
        query_sets.join(superset_counts.hint("merge"), ["set", "object_id"], "left")
        .fillna(0)
        .select("object_id", "first_date", "works", "own_days", *count_columns)
    )


def summarise_site_day_sets(
    works: DataFrame, level: AnyLevel = Level.PROCESSED
) -> DataFrame:
    """Return each site's distinct day sets: ``works``, its key ``set``, ``first_date`` and ``own_days``."""
    return (
        day_sets(works, [resolve_level(level)])
        .groupBy("object_id", F.col("day_works").alias("works"))
        .agg(F.min("date").alias("first_date"), F.count("*").alias("own_days"))
        .withColumn("set", set_key("works"))
    )


def _compute_daily_totals(works: DataFrame, column: str) -> DataFrame:
    """Compute totals per site day and work. ``case`` is a hash of the work and the full day set."""
    is_complete = ~F.greatest(*map(F.isnull, FACT_COLUMNS))
    day_window = Window.partitionBy(*SITE_DAY_KEYS)
    totals = (
        works.dropna(subset=["date", column])
        .select(
            *SITE_DAY_KEYS, *LINE_KEYS, "fraction", F.col(column).alias("work_name")
        )
        .repartition(*SITE_DAY_KEYS)
        .distinct()
        .groupBy(*SITE_DAY_KEYS, *LINE_KEYS, "work_name")
        .agg(F.avg(F.when(is_complete, F.col("fraction"))).alias("cell"))
        .groupBy(*SITE_DAY_KEYS, "work_name")
        .agg(F.sum("cell").alias("total"))
        .withColumn(
            "day_works", F.sort_array(F.collect_set("work_name").over(day_window))
        )
    )
    case_key = F.unhex(F.sha2(F.to_json(F.struct("work_name", "day_works")), 256))
    return totals.dropna(subset="total").select(
        *SITE_DAY_KEYS, "work_name", "total", case_key.alias("case")
    )


def _count_precedents_by_case(totals: DataFrame, tolerance: float) -> DataFrame:
    """Rank each ``asked`` total against other sites' ``known`` totals, partitioning by ``case``."""

    def build_counts_struct(partition_by: str) -> Column:
        n_history = F.expr(f"count_if(known) OVER (PARTITION BY {partition_by})")
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {float(tolerance)!r}D FOLLOWING"
        n_not_lower, n_not_higher = (
            F.expr(
                f"count_if(known) OVER (PARTITION BY {partition_by} ORDER BY total {order} {frame})"
            )
            for order in ("DESC", "ASC")
        )
        return F.struct(
            n_history.alias("n_precedents"),
            (n_history - n_not_lower).alias("n_lower"),
            (n_history - n_not_higher).alias("n_higher"),
        )

    pool_counts = {
        "overall": build_counts_struct("`case`"),
        "own": build_counts_struct("`case`, object_id"),
    }
    return _exclude_own_site_counts(
        totals.repartition("case").withColumns(pool_counts).where("asked")
    )


def _count_precedents_by_bucket(
    query_totals: DataFrame, known: DataFrame, tolerance: float
) -> DataFrame:
    """Compute the same result as `_count_precedents_by_case`, splitting each ``case`` across tasks."""
    ranks = materialize(
        _rank_against_history(
            _explode_pools(query_totals).distinct(), _explode_pools(known), tolerance
        )
    )
    counts = F.struct(*_COUNT_COLUMNS)
    site = F.col("pool.site")
    overall_ranks = ranks.where(site.isNull()).select(
        "case", "total", counts.alias("overall")
    )
    site_ranks = ranks.select(
        "case", site.alias("object_id"), "total", counts.alias("own")
    )
    ranked = splittable_join(query_totals, site_ranks, ["case", "object_id", "total"])
    return _exclude_own_site_counts(
        splittable_join(ranked, overall_ranks, ["case", "total"])
    )


def _exclude_own_site_counts(ranked: DataFrame) -> DataFrame:
    other_site_counts = [
        (F.col("overall")[name] - F.col("own")[name]).alias(name)
        for name in _COUNT_COLUMNS
    ]
    return ranked.select(*SITE_DAY_KEYS, "work_name", "total", *other_site_counts)


def _explode_pools(totals: DataFrame) -> DataFrame:
    sites = (F.col("object_id"), F.lit(None).cast("bigint"))
    pools = F.array(*[F.struct(site.alias("site")) for site in sites])
    return totals.select("case", F.explode(pools).alias("pool"), "total")


def _rank_against_history(
    asked: DataFrame, known: DataFrame, tolerance: float
) -> DataFrame:
    """Count a pool's ``known`` totals, and those below and above each ``asked`` total's tolerance band.

    Historical totals and the bounds of each tolerance band are sorted together by value. Values are
    split into narrow range buckets, so a large pool's running count is distributed across tasks.
    """
    bounds = [
        F.struct(
            (F.col("total") + side * tolerance).alias("value"),
            F.lit(side).alias("side"),
        )
        for side in (-1, 1)
    ]
    sweep_events = (
        known.groupBy(*_POOL_KEYS, F.col("total").alias("value"))
        .agg(F.count("*").alias("n"), F.lit(0).alias("side"))
        .unionByName(
            asked.select("*", F.inline(F.array(*bounds)), F.lit(0).alias("n")),
            allowMissingColumns=True,
        )
        .withColumn("bucket", ordered_bucket(F.col("value")))
    )
    pool_window = Window.partitionBy(*_POOL_KEYS)
    bucket_offsets = (
        sweep_events.groupBy(*_POOL_KEYS, "bucket")
        .agg(F.sum("n").alias("n"))
        .select(
            *_POOL_KEYS,
            "bucket",
            (F.sum("n").over(pool_window.orderBy("bucket")) - F.col("n")).alias(
                "before"
            ),
            F.sum("n").over(pool_window).alias("n_precedents"),
        )
    )
    bucket_window = Window.partitionBy(*_POOL_KEYS, "bucket").orderBy("value", "side")
    return (
        sweep_events.join(bucket_offsets, [*_POOL_KEYS, "bucket"])
        .withColumn("passed", F.col("before") + F.sum("n").over(bucket_window))
        .where(F.col("side") != 0)
        .groupBy(*_POOL_KEYS, "total", "n_precedents")
        .agg(
            F.min("passed").alias("n_lower"),
            (F.col("n_precedents") - F.max("passed")).alias("n_higher"),
        )
    )
