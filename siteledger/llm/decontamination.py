"""Detect benchmark contamination in a training corpus using its positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm.positional_index import PositionalIndex, find_phrases, extract_terms
from siteledger.llm.tasks import unused_column_name
from siteledger.plans.joins import broadcast_if_small, splittable_join
from siteledger.plans.scratch import materialize


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each indexed row.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. It matches a document exactly or with up to ``slop`` inserted words. ``spans`` holds
    the word ranges ``[start, stop)`` covered by matches, and ``n_hit`` counts those words.
    ``item_ids`` lists the distinct items with a matching window, in ascending order.

    Items with null text or no words produce no windows. Items with a null id still match but are
    omitted from ``item_ids``. Duplicate items count once, while duplicate documents each keep
    their row. Items and documents are never truncated. Documents with null or empty text are
    uncontaminated, as are all documents if the benchmark is empty. An empty index returns no rows.
    Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, item_id, text)
    )
    # Deduplicate windows across items so that each is searched only once.
    phrases = materialize(
        windows.select("terms")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    occurrences = materialize(find_phrases(index, phrases, slop))
    phrase_items = splittable_join(windows, phrases, "terms").select(
        "phrase", "item_id"
    )
    items_by_doc = (
        splittable_join(
            occurrences.select("phrase", "doc").distinct(), phrase_items, "phrase"
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return index.documents.join(
        _merge_overlapping_spans(occurrences).join(items_by_doc, "doc"), "doc", "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, report: DataFrame, max_share: float = 0.0, doc_id: str = "doc_id"
) -> DataFrame:
    """Drop documents whose fraction of contaminated words exceeds ``max_share``.

    ``report`` is the output of `measure_contamination`. Rows with the same id, including null, are
    kept or dropped together. The remaining rows are returned unchanged.
    """
    join_key = unused_column_name(docs, "_leaked")
    contaminated = report.where(F.col("n_hit") > max_share * F.col("n_words"))
    contaminated_ids = broadcast_if_small(
        contaminated.select(F.col("doc_id").alias(join_key)).distinct()
    )
    return docs.join(
        contaminated_ids, F.col(doc_id).eqNullSafe(F.col(join_key)), "left_anti"
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, item_id: str, text: str
) -> DataFrame:
    items = benchmark.select(
        F.col(item_id).alias("item_id"), extract_terms(text).alias("terms")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("terms", start, window_words))
    exploded = items.select("item_id", F.explode(windows).alias("terms"))
    return exploded.where(F.size("terms") > 0).distinct()


def _merge_overlapping_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches, first reducing them to one per start position."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.groupBy("doc", "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(
            F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        )
    )
