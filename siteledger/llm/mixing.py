"""Mix data sources to target weights using Pareto order sampling.

A source with a target of 1.6 times its size contributes one full copy of every document, plus a
sample for the remaining 0.6. Sampling follows Rosén's Pareto method ("On sampling with probability
proportional to size", 1997): a document with inclusion probability p draws a uniform u and is
ranked by ``(u / (1 - u)) / (p / (1 - p))``. The sample size is fixed in advance as the sum of all
p, and exactly that many documents are selected in ascending rank order.

A single very large document could push the sample far from its target. The few documents that are
large relative to their source are therefore handled first, and the sample size is computed from
the remaining target.

No source is fully sorted or collected. A histogram of the ranks locates each sample's cutoff, and
every row then compares its own rank with that cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.arrays import empty_array
from siteledger.llm.tasks import sanitize_text, unused_column_name
from siteledger.plans.joins import broadcast_if_small, splittable_join
from siteledger.plans.ranking import with_global_row_number
from siteledger.plans.scratch import materialize

#: A document is large if it exceeds both 1/128 of its source's size and 8 times the mean size.
#: A source therefore has fewer than 128 large documents.
_LARGE_SHARE, _LARGE_FACTOR = 1 / 128, 8


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(sanitize_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    ordered = sources.withColumn(
        "order", F.struct(F.isnull("source").alias("last"), "source")
    )
    cycle_index = (F.col("place") % len(cycle)).cast("int")
    weight = F.lit([float(weight) for weight in cycle])[cycle_index]
    return with_global_row_number(ordered, "order", "place").select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_share: float = 1.0,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
    draws: int = 16,
    bin_rows: int = 1024,
    doc_id: str = "doc_id",
    source: str = "source",
    result: str = "mix",
) -> DataFrame:
    """Add a ``result`` struct with the row's ``copies`` in the mix, ``source_size`` and ``target``.

    A budget of ``total_share`` times the sum of ``size`` is allocated to sources by ``weights``
    (columns ``source`` and ``weight``). Each target is capped at ``max_copies`` times its source's
    size, and the excess is redistributed by weight. Within a source, inclusion probabilities are
    proportional to ``importance``, flattened as needed to stay below one, and scaled to meet the
    target in expectation.

    A sample with a fixed document count can still miss a target measured in ``size``, so ``draws``
    independent samples are drawn and the closest is used. Random draws depend only on ``seed`` and
    the id, so results are deterministic regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight or size contribute
    nothing. Null or negative sizes and importances count as zero. Rows with the same id, including
    null, share their draws, so duplicates are selected or skipped together. A very long document is
    never truncated: it is skipped if it would overshoot the target, selected if the others cannot
    reach it, and sampled otherwise. All rows and other columns are preserved, and empty input
    produces an empty result.
    """
    if total_share < 0 or min(max_copies, draws, bin_rows) < 1:
        raise ValueError(
            "total_share must not be negative, and the other numbers must be positive"
        )
    # Integer sums do not depend on aggregation order, which keeps reruns deterministic.
    scaled_importance = F.lit(1) if importance is None else F.round(importance * 1000)
    unit = F.struct(
        F.struct(F.col(source).alias("name")).alias("source"),
        F.xxhash64(F.lit(seed), doc_id).alias("id"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.greatest(scaled_importance.try_cast("bigint"), F.lit(0)).alias("merit"),
    )
    units = materialize(docs.select(unit.alias("unit")).select("unit.*"))
    designs = _build_sampling_designs(units, weights, total_share, max_copies)
    plans = designs.join(
        _find_sample_cutoffs(units, designs, draws, bin_rows), "source", "left"
    )

    join_key, unit_col, plan_col = (
        unused_column_name(docs, prefix) for prefix in ("_source", "_unit", "_plan")
    )
    lookup = plans.select(
        F.col("source").alias(join_key), F.struct("design", "last").alias(plan_col)
    )
    row = F.col(unit_col)
    design = F.col(plan_col)["design"]
    cutoff = F.col(plan_col)["last"]
    rank = _pareto_rank(
        row["id"], cutoff["draw"], _inclusion_probability(row["merit"], design)
    )
    is_sampled = (
        F.struct(rank.alias("rank"), row["id"].alias("id")) <= cutoff["position"]
    )
    is_large = row["size"] > design["large_above"]
    is_selected = F.when(
        is_large, F.array_contains(design["large_taken"], row["id"])
    ).otherwise(is_sampled)
    copies = design["whole"] + F.coalesce(is_selected.cast("int"), F.lit(0))
    return (
        docs.withColumn(unit_col, unit)
        .withColumn(join_key, row["source"])
        .join(broadcast_if_small(lookup), join_key)
        .withColumn(
            result,
            F.struct(
                copies.alias("copies"),
                design["source_size"].alias("source_size"),
                design["target"].alias("target"),
            ),
        )
        .drop(join_key, unit_col, plan_col)
    )


def repeat_copies(mixed: DataFrame, result: str = "mix") -> DataFrame:
    """Replicate each row according to the copy count assigned by `mix_sources`."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col(result)["copies"]))
    return mixed.withColumn(result, copies).drop(result)


def _build_sampling_designs(
    units: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, full copies, selected large documents and sample parameters."""
    mean_size = F.sum("size") / F.count("*")
    large_threshold = F.greatest(
        F.sum("size") * _LARGE_SHARE, mean_size * _LARGE_FACTOR
    )
    sizes = units.groupBy("source").agg(
        F.sum("size").alias("source_size"), large_threshold.alias("large_above")
    )
    is_small = F.col("size") <= F.col("large_above")
    importance = F.when(is_small, F.col("merit").cast("decimal(20)"))
    totals = (
        splittable_join(units, broadcast_if_small(sizes), "source")
        .groupBy(*sizes.columns)
        .agg(
            F.count(importance).alias("n_rows"),
            F.sum(F.when(is_small, F.col("size"))).alias("small_size"),
            F.sum(importance).cast("double").alias("merit_sum"),
            F.sum(importance * F.col("size")).cast("double").alias("moment"),
            F.max(importance).cast("double").alias("top_merit"),
            F.collect_list(F.when(~is_small, F.struct("size", "id"))).alias("large"),
        )
    )
    source_name = (
        F.col("source")
        .cast(units.schema["source"].dataType["name"].dataType)
        .alias("name")
    )
    source_weights = weights.groupBy(F.struct(source_name).alias("source")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "source", "left").withColumn(
            "weight", F.greatest(F.col("weight").cast("decimal(28, 12)"), F.lit(0))
        )
    )
    full_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    sources = materialize(
        sources.withColumn(
            "target", _compute_source_target(sources, total_share, max_copies)
        )
        .withColumn("whole", full_copies)
        .withColumn("large", _select_large_documents())
    )
    raw_rate = F.coalesce(F.try_divide("large.open", "small_size"), F.lit(0.0))
    sampling_rate = F.least(F.greatest(raw_rate, F.lit(0.0)), F.lit(1.0))
    mean_importance = F.coalesce(F.try_divide("moment", "small_size"), F.lit(0.0))
    max_slope = F.try_divide(1 - sampling_rate, F.col("top_merit") - mean_importance)
    slope = F.coalesce(
        F.least(F.try_divide(sampling_rate, mean_importance), F.abs(max_slope)),
        F.lit(0.0),
    )
    intercept = sampling_rate - slope * mean_importance
    design = F.struct(
        "n_rows",
        "source_size",
        "target",
        "whole",
        "large_above",
        F.col("large.taken").alias("large_taken"),
        F.col("large.open").alias("open"),
        intercept.alias("base"),
        slope.alias("slope"),
        F.when(
            sampling_rate > 0,
            F.round(intercept * F.col("n_rows") + slope * F.col("merit_sum")),
        )
        .otherwise(0)
        .cast("bigint")
        .alias("n_sampled"),
    )
    return sources.select("source", design.alias("design"))


def _select_large_documents() -> Column:
    """Greedily select from the ``large`` documents in descending size order.

    The result holds the selected ids (``taken``) and the remaining target (``open``). Each document
    is selected or skipped, whichever lets the rest get closest to the target. If the target is
    reachable either way, the document is sampled at the rate still required.
    """

    def make_state(
        remaining_target: Column, undecided_size: Column, selected_ids: Column
    ) -> Column:
        fields = {
            "open": remaining_target,
            "undecided": undecided_size,
            "taken": selected_ids,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def sum_duplicate_sizes(doc: Column) -> Column:
        n_occurrences = F.size(F.filter("large", lambda other: other == doc))
        return doc.withField("size", doc["size"] * n_occurrences)

    def update_state(acc: Column, doc: Column) -> Column:
        remaining_size = acc["undecided"] - doc["size"]
        target_if_selected = acc["open"] - doc["size"]
        overshoot = F.greatest(-target_if_selected, F.lit(0.0))
        shortfall = F.greatest(acc["open"] - remaining_size, F.lit(0.0))
        is_sampled = (
            _hash_to_uniform(doc["id"], F.lit(0)) * acc["undecided"] < acc["open"]
        )
        is_selected = F.when(overshoot == shortfall, is_sampled).otherwise(
            overshoot < shortfall
        )
        state_if_selected = make_state(
            target_if_selected, remaining_size, F.array_append(acc["taken"], doc["id"])
        )
        return F.when(is_selected, state_if_selected).otherwise(
            make_state(acc["open"], remaining_size, acc["taken"])
        )

    sorted_docs = F.sort_array(
        F.transform(F.array_distinct("large"), sum_duplicate_sizes), asc=False
    )
    source_size = F.col("source_size")
    initial_state = make_state(
        F.col("target") - F.col("whole") * source_size,
        source_size,
        empty_array("bigint"),
    )
    return F.aggregate(sorted_docs, initial_state, update_state)


def _compute_source_target(
    sources: DataFrame, total_share: float, max_copies: int
) -> Column:
    """Allocate by water-filling: raise the size per unit weight until no more sources hit a cap."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight").cast("double")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < size_per_weight * weight
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(size_per_weight * weight, cap.cast("double"))
        size_per_weight = (total_share * total_size - capped_size) / float(
            uncapped_weight
        )
        prev_n_capped = n_capped


def _find_sample_cutoffs(
    units: DataFrame, designs: DataFrame, draws: int, bin_rows: int
) -> DataFrame:
    """For each sampled source, return the draw closest to its target and that draw's cutoff."""
    design = F.col("design")
    rank = _pareto_rank(
        F.col("id"), F.col("draw"), _inclusion_probability(F.col("merit"), design)
    )
    sample_size = design["n_sampled"]
    # Scaled by the mean inclusion odds, rank / (1 + rank) is close to uniform, so bins fill evenly.
    uniform_rank = 1 - 1 / (
        1 + F.col("rank") * sample_size / (design["n_rows"] - sample_size + 1)
    )
    ranked = (
        splittable_join(
            units, broadcast_if_small(designs.where(sample_size > 0)), "source"
        )
        .where(F.col("size") <= design["large_above"])
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
        .withColumn("rank", rank)
        .withColumn("bin", F.floor(uniform_rank * F.ceil(design["n_rows"] / bin_rows)))
    )
    bin_keys = ["source", "draw", "bin"]
    cumulative_window = Window.partitionBy("source", "draw").orderBy("bin")
    cutoff_bins = (
        ranked.groupBy(
            *bin_keys, sample_size.alias("wanted"), design["open"].alias("open")
        )
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        .select(
            *bin_keys,
            "n",
            (F.col("wanted") - F.sum("n").over(cumulative_window) + F.col("n")).alias(
                "wanted"
            ),
            (
                F.col("open") - F.sum("size").over(cumulative_window) + F.col("size")
            ).alias("open"),
        )
        .where(F.col("wanted").between(1, F.col("n")))
    )
    bin_window = Window.partitionBy(*bin_keys).orderBy("rank", "id")
    cutoff = F.struct(
        F.abs(F.col("open") - F.sum("size").over(bin_window)).alias("miss"),
        "draw",
        F.struct("rank", "id").alias("position"),
    )
    return (
        ranked.select(*bin_keys, "rank", "id", "size")
        .join(broadcast_if_small(cutoff_bins), bin_keys)
        .withColumns({"place": F.row_number().over(bin_window), "outcome": cutoff})
        .where(F.col("place") == F.col("wanted"))
        .groupBy("source")
        .agg(F.min("outcome").alias("last"))
    )


def _inclusion_probability(scaled_importance: Column, design: Column) -> Column:
    """Return the inclusion probability, clamped away from 0 and 1 to keep its odds finite."""
    probability = design["base"] + design["slope"] * scaled_importance
    return F.least(F.greatest(probability, F.lit(1e-12)), F.lit(1 - 1e-12))


def _pareto_rank(unit_id: Column, draw: Column, probability: Column) -> Column:
    uniform = _hash_to_uniform(unit_id, draw)
    return uniform / (1 - uniform) / (probability / (1 - probability))


def _hash_to_uniform(unit_id: Column, draw: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(unit_id, draw), 12) + 0.5) / 2.0**52
