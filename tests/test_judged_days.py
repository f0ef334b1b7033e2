"""Tests that day comparisons agree whether a group is ranked in one task or split across many."""

import random

import pytest

from siteledger.analytics import precedents
from tests.builders import fact, jan, view
from tests.comparison import get_physical_plan, collect_rows


def test_totals_are_shuffled_once_without_skew(spark):
    works = view(spark, [fact(1, 1, "drill", 2.0), fact(2, 1, "drill", 3.0)])
    result = precedents.compare_days_to_history(works, works)
    assert get_physical_plan(result).count("hashpartitioning") == 1
    assert sorted(collect_rows(result, "object_id", "verdict")) == [
        (1, "below"),
        (2, "above"),
    ]


@pytest.mark.parametrize("crowded_totals", [30, 1000])
def test_comparison_counts_match_brute_force(spark, monkeypatch, crowded_totals):
    rng = random.Random(0)
    days = [
        (site, day, "drill" if day else "pile") for site in range(6) for day in range(6)
    ]
    plan, history = ([(*day, rng.randrange(6) / 2) for day in days] for _ in range(2))
    expected = []
    for site, day, work, total in plan:
        other_totals = [row[3] for row in history if row[0] != site and row[2] == work]
        n_lower, n_higher = (
            sum(sign * (total - other) > 0.5 for other in other_totals)
            for sign in (1, -1)
        )
        expected.append(
            (site, jan(day), work, total, len(other_totals), n_lower, n_higher)
        )
    monkeypatch.setattr(precedents, "_CROWDED_TOTALS", crowded_totals)
    views = (view(spark, [fact(*row) for row in rows]) for rows in (plan, history))
    assert (
        sorted(
            collect_rows(
                precedents.compare_days_to_history(*views, tolerance=0.5).drop(
                    "verdict"
                )
            )
        )
        == expected
    )
