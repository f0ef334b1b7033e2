"""Tests for pulls on a small dataset with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from siteledger import Level, SiteHistory
from siteledger.jobs.miss_log import open_miss_log
from siteledger.model import PIVOT_KEYS
from siteledger.operators import coverage, pulls, validation
from tests.builders import fact, jan, make_tables, view
from tests.comparison import collect_rows

DRILL_AND_PILE = [["drill", "pile"]]


@pytest.fixture(scope="module")
def history(spark):
    tables = make_tables(
        spark,
        works_names_mv=[
            *[fact(1, 1, "drill", amount) for amount in (2.0, 2.0, 8.0)],
            fact(1, 1, "pile", 5.0),
            fact(1, 2, "drill", 1.0),
            *[fact(1, 4, name, 3.0) for name in ("drill", "pile", "weld")],
            fact(1, 5, "drill", 6.0),
            fact(1, 5, "pile", 0.0),
            fact(1, 5, None, 9.0),
            fact(2, 2, "drill", 7.0),
            fact(2, 2, "pile", 1.0),
            fact(2, 8, "paint", 1.0, typed_lvl2_name="Отделка"),
            fact(3, 2, "drill", 5.0, object_name="Site 1"),
            fact(3, None, "pile", 5.0),
        ],
        resource_names_mv=[
            fact(1, 0, "crane", 9.0),
            fact(1, 1, "crane", 1.0),
            fact(1, 3, "crane", 2.0),
            fact(1, 3, "crane", 2.0),
            fact(1, 96, "crane", 6.0),
            fact(2, 3, "truck", 4.0),
        ],
    )
    return SiteHistory(tables)


def collect_cells(pivots, name):
    return sorted(
        collect_rows(pivots.cells.where(F.col("name") == name), "date", "fraction")
    )


def test_exact_days_ignore_order_duplicates_amounts_and_null_names(spark, history):
    pulls_df = pulls.create_pull_table(spark, [["pile", "drill", "pile", None], []])
    assert sorted(
        collect_rows(pulls.exact_days(history.tables.works_names_mv, pulls_df))
    ) == [
        (0, 1, jan(1), 4),
        (0, 1, jan(5), 3),
        (0, 2, jan(2), 2),
    ]


def test_pull_deduplicates_rows(history):
    assert collect_cells(history.pull_schedules(DRILL_AND_PILE), "drill")[0] == (
        jan(1),
        5.0,
    )


def test_deduplication_considers_undeclared_columns(spark, history):
    works, resources = history.tables.fact_views()
    works_with_id = works.withColumn("row_id", F.monotonically_increasing_id())
    pulls_df = pulls.create_pull_table(spark, DRILL_AND_PILE)
    pivots = pulls.pull_schedules(
        works_with_id, resources, pulls_df, pulls.exact_days(works, pulls_df)
    )
    assert collect_cells(pivots, "drill")[0] == (jan(1), 4.0)


def test_resources_keep_original_dates_from_first_exact_day(history):
    pivots = history.pull_schedules(DRILL_AND_PILE)
    assert collect_cells(pivots, "crane") == [
        (jan(1), 1.0),
        (jan(3), 2.0),
        (jan(96), 6.0),
    ]
    assert collect_cells(pivots, "truck") == [(jan(3), 4.0)]


def test_anchored_resources_are_averaged_per_exact_day(history):
    pivots = history.pull_schedules(DRILL_AND_PILE, anchored=True)
    assert collect_cells(pivots, "crane") == [(jan(1), 3.0), (jan(5), 6.0)]
    assert collect_cells(pivots, "truck") == [(jan(2), 4.0)]


def test_resource_list_filters_only_resources(history):
    pivot = history.pull_schedules(DRILL_AND_PILE, resources=["truck"]).pivot(pull_id=0)
    assert pivot.columns == [*PIVOT_KEYS, *(str(jan(day)) for day in (1, 2, 3, 5))]
    assert {name for (name,) in collect_rows(pivot, "name")} == {
        "truck",
        "drill",
        "pile",
    }


def test_sites_with_same_name_merge_unless_separate_sites_is_set(history):
    assert collect_cells(history.pull_schedules([["drill"]]), "drill") == [
        (jan(2), 3.0)
    ]
    per_site_pivots = history.pull_schedules([["drill"]], separate_sites=True)
    assert collect_cells(per_site_pivots, "drill") == [(jan(2), 1.0), (jan(2), 5.0)]


def test_misses_are_appended_to_log_and_matches_are_returned(spark, history, tmp_path):
    log_path = str(tmp_path)
    history.pull_schedules([["weld"]], log_path=log_path)
    trades = [["Сваи"], ["Отделка"], []]
    pivots = history.pull_schedules(trades, level=Level.TYPED_LVL2, log_path=log_path)
    assert [label for label, _ in pivots] == [{"pull_id": 1}]
    assert sorted(
        collect_rows(open_miss_log(spark, log_path).read(), "pull_id", "log_line")
    ) == [
        (0, "pull not found [weld]"),
        (0, "pull not found [Сваи]"),
        (2, "pull not found []"),
    ]
    assert any(
        "Сваи" in part.read_text(encoding="utf-8") for part in tmp_path.rglob("*.json")
    )


def test_explain_misses_returns_reason_per_miss(spark, history):
    work_lists = [[], ["drill", "Pile"], ["drill", "paint"], ["pile"], ["drill"]]
    works = history.tables.works_names_mv
    reasons = coverage.explain_misses(works, pulls.create_pull_table(spark, work_lists))
    assert sorted(collect_rows(reasons)) == [
        (0, "empty", [], 0),
        (1, "unseen_name", ["Pile"], 0),
        (2, "never_together", [], 0),
        (3, "never_alone", [], 4),
    ]


def test_validation_drops_days_with_zero_work_or_nonzero_resource_usage(spark, history):
    works, resources = history.tables.fact_views()
    pulls_df = pulls.create_pull_table(spark, DRILL_AND_PILE)
    totals = validation.compute_validated_totals(
        works, resources, pulls_df, pulls.exact_days(works, pulls_df)
    )
    assert sorted(collect_rows(totals)) == [
        (0, 2, jan(2), "drill", 7.0),
        (0, 2, jan(2), "pile", 1.0),
    ]


def test_malformed_requests_are_rejected(history):
    with pytest.raises(TypeError):
        history.pull_schedules(["drill", "pile"])
    with pytest.raises(ValueError):
        history.pull_schedules(history.tables.pulls, resources=["crane"])


def test_work_total_includes_resource_with_same_name(spark):
    works, resources = (
        view(spark, [fact(1, 1, "drill", amount)]) for amount in (2.0, 3.0)
    )
    pulls_df = pulls.create_pull_table(spark, [["drill"]])
    totals = validation.compute_validated_totals(
        works, resources, pulls_df, pulls.exact_days(works, pulls_df)
    )
    assert collect_rows(totals) == [(0, 1, jan(1), "drill", 5.0)]


def test_covering_days_and_sites(spark, history):
    works = history.tables.works_names_mv
    pulls_df = pulls.create_pull_table(spark, [["weld", "drill"], []])
    assert collect_rows(coverage.covering_days(works, pulls_df)) == [
        (0, 1, jan(4), ["pile"], False)
    ]
    assert collect_rows(coverage.find_covering_sites(works, pulls_df)) == [
        (0, 1, jan(1), jan(4), jan(5), 4)
    ]


def test_nearest_sets_are_ranked_by_similarity(spark, history):
    pulls_df = pulls.create_pull_table(spark, [["drill", "weld"]])
    assert sorted(
        collect_rows(coverage.nearest_sets(history.tables.works_names_mv, pulls_df))
    ) == [
        (0, 1, ["drill", "pile", "weld"], 2 / 3, 1),
        (0, 2, ["drill"], 1 / 2, 2),
        (0, 3, ["drill", "pile"], 1 / 3, 3),
    ]


def test_pull_falls_back_to_most_frequent_granulary_name(spark):
    rows = [(1, "bore", "Drilling"), (None, "bore", "Drilling"), (2, "bore", "Boring")]
    rows += [(3, "drill", "Drilling"), (4, "auger", "Drilling")]
    works = view(
        spark, [fact(1, day, name, granulary_name=kind) for day, name, kind in rows]
    )
    pulls_df = pulls.create_pull_table(
        spark, [["bore"], ["bore", "unknown"]], level=Level.PROCESSED
    )
    result = sorted(collect_rows(coverage.evaluate_level_fallback(works, pulls_df)))
    assert result == [(0, ["Drilling"], 2, 3), (1, [], 0, 0)]
