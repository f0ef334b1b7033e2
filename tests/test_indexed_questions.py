"""Tests for near-miss queries and SQL table functions that read only the two indexes."""

import pytest

from siteledger import SiteHistory, Tables
from siteledger.operators.facts import day_sets
from siteledger.warehouse.pull_index import PullIndex
from tests.builders import fact, jan, view
from tests.comparison import collect_rows


def test_set_is_removed_from_index_when_its_last_day_is_replaced(spark, tmp_path):
    index = PullIndex(spark, str(tmp_path))
    index.build(
        day_sets(view(spark, [fact(1, day, work) for day in (1, 2) for work in "ab"]))
    )
    history = SiteHistory(Tables.from_frames(spark, {}), pull_index=index)

    index.update(view(spark, [fact(1, 1, "a"), fact(1, 1, "c")]))
    covering_days = collect_rows(history.covering_days([["a"]]), "date", "other_works")
    assert sorted(covering_days) == [(jan(1), ["c"]), (jan(2), ["b"])]
    assert collect_rows(history.explain_misses([["b"]])) == [(0, "never_alone", [], 1)]

    index.update(view(spark, [fact(1, 2, "c"), fact(1, 2, "a")]))
    index.table.compact()
    assert collect_rows(history.explain_misses([["b"]])) == [
        (0, "unseen_name", ["b"], 0)
    ]
    assert collect_rows(history.nearest_sets([["a", "b"]]), "day_works", "n_days") == [
        (["a", "c"], 2)
    ]
