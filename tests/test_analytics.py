"""Tests for analytics with no SQL equivalent, using brute-force references or error bounds."""

import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from siteledger.analytics.fleet import resource_rates
from siteledger.analytics.name_matching import suggest_names
from siteledger.analytics.patterns import mine_frequent_sequences
from siteledger.analytics.precedents import compare_days_to_history
from siteledger.analytics.progress import find_critical_chains
from siteledger.analytics.relevance import rank_sites
from siteledger.analytics.similar_sites import find_similar_sites
from siteledger.quality.journal import detect_drift
from siteledger.quality.names import find_spelling_variants
from tests.builders import fact, jan, make_tables, view
from tests.comparison import assert_same_rows, collect_rows


def reference_longest_chains(tasks):
    """Return the task count, the longest chain's days and task count, and the span in days.

    Ties on duration go to the chain with the fewest tasks.
    """
    best_chains = []
    for start, finish in sorted(tasks):
        days, neg_task_count = max(
            [(0, 0), *(score for end, score in best_chains if end < start)]
        )
        best_chains.append((finish, (days + finish - start + 1, neg_task_count - 1)))
    days, neg_task_count = max(score for _, score in best_chains)
    span = max(finish for _, finish in tasks) - min(start for start, _ in tasks) + 1
    return len(tasks), days, -neg_task_count, span


@pytest.mark.parametrize("block_intervals", [8, 1000])
def test_critical_chains_with_many_ties(spark, block_intervals):
    rng = random.Random(0)
    rows, expected = [], []
    for site in range(60):
        starts = [rng.randrange(15) for _ in range(rng.randint(1, 25))]
        tasks = [(start, start + rng.randrange(4)) for start in starts]
        rows += [
            fact(site, day, f"task {n}") for n, task in enumerate(tasks) for day in task
        ]
        expected.append((site, *reference_longest_chains(tasks)))
    assert_same_rows(
        collect_rows(find_critical_chains(view(spark, rows), block_intervals)), expected
    )


def test_works_with_same_start_date_do_not_form_sequences(spark):
    same_day_rows = [
        fact(site, 1, f"work {n:02}") for site in range(4) for n in range(40)
    ]
    works = view(
        spark, same_day_rows + [fact(site, 2, "handover") for site in range(4)]
    )
    expected = [([f"work {n:02}", "handover"], 4, 1.0) for n in range(40)]
    assert sorted(collect_rows(mine_frequent_sequences(works))) == expected


def reference_pagerank(edges, seeds):
    """Solve personalized PageRank as a dense linear system and return normalized site scores."""
    sites = sorted({site for site, _, _ in edges})
    nodes = {
        node: n for n, node in enumerate([*sites, *{work for _, work, _ in edges}])
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for site, work, days in edges:
        weights[nodes[site], nodes[work]] = weights[nodes[work], nodes[site]] = days
    teleport = np.array([node in seeds for node in nodes], dtype=float)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0), teleport
    )
    return list(
        zip(sites, (scores[: len(sites)] / scores[: len(sites)].sum()).tolist())
    )


def test_relevance_propagates_only_to_connected_sites(spark):
    edges = [
        (1, "drill", 2),
        (1, "pile", 1),
        (2, "pile", 3),
        (2, "weld", 1),
        (3, "paint", 1),
    ]
    works = view(
        spark, [fact(site, day, work) for site, work, n in edges for day in range(n)]
    )
    scores = dict(collect_rows(rank_sites(works, ["drill", "absent"])))
    assert scores == pytest.approx(dict(reference_pagerank(edges, ["drill"])), abs=1e-9)
    assert scores[3] == 0 and sum(scores.values()) == pytest.approx(1)
    assert rank_sites(works, ["absent"]).isEmpty()


def neighbour_recall(rows, sets):
    """Validate neighbour scores and ranks, then return recall against the exact top five.

    A neighbour counts as a match if its score is within 0.05 of the exact score at that rank.
    """

    def jaccard(left, right):
        return len(sets[left] & sets[right]) / len(sets[left] | sets[right])

    neighbours_by_site = defaultdict(list)
    for site, rank, neighbour, score in sorted(rows):
        assert neighbour != site and score == pytest.approx(jaccard(site, neighbour))
        neighbours_by_site[site].append((-score, neighbour))
        assert score >= 0.5 and rank == len(neighbours_by_site[site]) <= 5
        assert neighbours_by_site[site] == sorted(set(neighbours_by_site[site]))
    n_matched = n_expected = 0
    for site in sets:
        ranked = sorted(
            (jaccard(site, other) for other in sets if other != site), reverse=True
        )
        top_scores = [score for score in ranked[:5] if score >= 0.5]
        n_expected += len(top_scores)
        n_matched += sum(
            -neg_score >= score - 0.05
            for (neg_score, _), score in zip(neighbours_by_site[site], top_scores)
        )
    return n_matched / n_expected


def test_similar_sites_recall_when_duplicates_and_near_duplicates_exceed_leaf_size(
    spark,
):
    rng = random.Random(0)
    common = {f"work {n}" for n in range(150)}
    sets = {site: {"drill", "pile"} for site in range(100)}
    sets |= {site: common | {f"extra {site}"} for site in range(100, 200)}
    sets |= {site: set(rng.sample("abcdefghijk", 5)) for site in range(200, 300)}
    works = view(
        spark, [fact(site, 1, name) for site, names in sets.items() for name in names]
    )
    assert (
        neighbour_recall(collect_rows(find_similar_sites(works, leaf_size=24)), sets)
        >= 0.95
    )


def trigrams(text):
    text = unicodedata.normalize("NFC", text).lower()
    return {text[n : n + 3] for n in range(len(text) - 2) if text[n : n + 3].isalpha()}


def test_suggest_names_does_not_truncate_long_names(spark):
    name = "1. " * 2000 + "СВАИ\N{COMBINING BREVE}: забивка"
    tables = make_tables(
        spark, works=[(1, name)], work_levels=[(1, "any", "Забивка свай")]
    )
    assert collect_rows(suggest_names(tables.works, tables.work_levels)) == [
        (name, "Забивка свай", 1.0)
    ]


def test_spelling_variants_normalize_unicode_whitespace_case_and_composition(spark):
    decomposed = "cafe\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}три\t"
    spellings = ["\N{EM SPACE}Café  ТРИ", decomposed, *["CAFÉ\n\N{NEXT LINE}ТРИ"] * 2]
    works = make_tables(
        spark, works=list(enumerate([*spellings, "cafe три", " ", "", None]))
    ).works
    variants = collect_rows(find_spelling_variants(works))
    expected = [
        (name, "café три", n, spellings[-1]) for name, n in Counter(spellings).items()
    ]
    assert_same_rows(variants, expected)


def test_planned_day_is_compared_to_other_sites_with_same_work_set(spark):
    history = [
        fact(1, 1, "drill", 2.0),
        fact(1, 1, "drill", 2.0),
        fact(2, 5, "drill", 4.0),
    ]
    history += [fact(3, 1, "drill", 50.0), fact(3, 1, "pile", None)]
    amounts = [-1.0, 2 - 1e-7, 3.0, 5.0]
    planned = [fact(9, day, "drill", amount) for day, amount in enumerate(amounts)]
    planned += [
        fact(2, 9, "drill", 3.0),
        fact(3, 9, "drill", 1.0),
        fact(3, 9, "pile", None),
    ]
    result = compare_days_to_history(view(spark, planned), view(spark, history))
    assert [(row[0], *row[4:]) for row in sorted(collect_rows(result))] == [
        (2, 1, 1, 0, "above"),
        (3, 0, 0, 0, "unseen"),
        (9, 2, 0, 2, "below"),
        (9, 2, 0, 1, "within"),
        (9, 2, 1, 1, "within"),
        (9, 2, 2, 0, "above"),
    ]


def test_drift_is_reported_only_for_days_in_both_inputs(spark):
    stored = [
        fact(1, 1, "same", 2.0),
        fact(1, 1, "more"),
        fact(1, 1, "gone"),
        fact(1, 2, "old"),
    ]
    incoming = [fact(1, 1, "same"), fact(1, 1, "more")] * 2
    incoming += [fact(1, 1, "new", None), fact(1, 3, "late")]
    assert sorted(
        collect_rows(detect_drift(view(spark, stored), view(spark, incoming)))
    ) == [
        (1, jan(1), "gone", "removed", 1.0, None),
        (1, jan(1), "more", "changed", 1.0, 2.0),
        (1, jan(1), "new", "added", None, 0.0),
    ]


def test_rates_are_fitted_on_days_with_one_work(spark):
    works = [fact(1, day, "drill", float(day)) for day in range(11)] + [
        fact(1, 10, "pile")
    ]
    hours = [
        fact(1, day, "crane", 1 + 2.0 * day if day < 10 else 99.0) for day in range(11)
    ]
    rates = resource_rates(
        view(spark, works * 2), view(spark, [*hours, fact(1, 1, "truck")])
    )
    assert_same_rows(collect_rows(rates), [("drill", "m", "crane", 10, 2.0, 1.0)])
