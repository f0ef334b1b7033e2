"""Tests that maintaining the stored views shuffles as few rows as possible."""

import pytest
from pyspark.sql import DataFrameWriter

from siteledger.operators.facts import day_sets, with_work_flag
from siteledger.operators.pulls import create_pull_table
from siteledger.warehouse import pull_index
from siteledger.warehouse.facts import SiteFacts
from siteledger.warehouse.layout import Layout
from tests.builders import fact, view
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
WORKS = [fact(site, day, "drill") for site in (1, 3) for day in (1, 2)]
FRESH = [fact(1, 1, "weld"), fact(3, 2, "weld")]


def find_shuffles(plan):
    return [node for node in plan.split("\n\n") if ") Exchange\nInput" in node]


@pytest.fixture
def facts(spark, tmp_path):
    site_facts = SiteFacts(spark, str(tmp_path))
    site_facts.build(
        view(spark, WORKS), view(spark, WORKS), Layout(2, large_sites=(3,))
    )
    return site_facts


def test_day_lookup_uses_bucketed_scan(spark, facts, settings):
    with settings(NO_BROADCAST):
        result_df = facts.rows_on(with_work_flag(view(spark, FRESH * 2), True))
        assert "Bucketed: true" in get_physical_plan(result_df)
        assert_same_rows(
            collect_rows(result_df), [(True, *WORKS[0]), (True, *WORKS[3])]
        )


@pytest.fixture
def rewrite_plan(spark, facts, settings, monkeypatch):
    plans, original_write = [], facts.partitions.write

    def capture_plan(rows, layout, full):
        plans.append(get_physical_plan(rows))
        original_write(rows, layout, full)

    monkeypatch.setattr(facts.partitions, "write", capture_plan)
    with settings(NO_BROADCAST):
        facts.refresh(with_work_flag(view(spark, FRESH), True))
    return plans[0]


def test_refresh_drops_replaced_rows_using_bucketed_scan(facts, rewrite_plan):
    assert "Bucketed: true" in rewrite_plan
    assert_same_rows(collect_rows(facts.views()[0]), WORKS[1:3] + FRESH)


def test_refresh_uses_broadcast_anti_join_for_changed_days(rewrite_plan):
    assert "BroadcastHashJoin LeftAnti" in rewrite_plan


def test_refresh_does_not_shuffle_stored_rows_to_find_replacements(rewrite_plan):
    assert not any("fraction#" in node for node in find_shuffles(rewrite_plan))


def test_build_and_refresh_each_shuffle_grouped_rows_once_without_presorting(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_insert = DataFrameWriter.insertInto

    def capture_plan(writer, table):
        plans.append(get_physical_plan(writer._df))
        original_insert(writer, table)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan)
    site_facts = SiteFacts(spark, str(tmp_path))
    site_facts.build(
        view(spark, WORKS), view(spark, WORKS), Layout(2, large_sites=(3,))
    )
    site_facts.refresh(with_work_flag(view(spark, FRESH), True))
    assert len(plans) == 2
    for plan in plans:
        (shuffle,) = [node for node in find_shuffles(plan) if "object_name#" in node]
        assert "fraction#" not in shuffle and "collect_list" not in plan
    assert_same_rows(collect_rows(site_facts.views()[0]), WORKS[1:3] + FRESH)


def test_build_shuffles_grouped_rows_without_data_loss(spark, tmp_path, monkeypatch):
    dataframe_class, plans = type(spark.range(0)), []
    original_write = dataframe_class.write.fget

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_class, "write", property(capture_plan))
    works = [*WORKS, *WORKS, fact(1, None, None, None, physical_volume=None)]
    site_facts = SiteFacts(spark, str(tmp_path))
    site_facts.build(view(spark, works), view(spark, []), Layout(2))
    shuffles = [node for node in plans[0].split("\n\n") if ") Exchange\nInput" in node]
    assert shuffles and not any("fraction#" in node for node in shuffles)
    assert_same_rows(collect_rows(site_facts.views()[0]), works)


def test_covering_days_filters_index_before_shuffle_for_many_pulls(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pull_index, "_LISTED_PULLS", 0)
    index = pull_index.PullIndex(spark, str(tmp_path))
    index.build(day_sets(view(spark, WORKS + FRESH)))
    days_df = index.covering_days(create_pull_table(spark, [["weld"]]))
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(days_df)
    assert sorted(collect_rows(days_df, "object_id", "other_works")) == [
        (1, ["drill"]),
        (3, ["drill"]),
    ]
