"""Tests that full-history jobs minimize shuffles of the name columns."""

import re

import pytest
from siteledger.model import FACT_VIEWS
from siteledger.operators import pivot
from siteledger.operators.facts import union_views
from siteledger.streaming.job import read_file_stream
from siteledger.streaming.schedules import LiveSchedules
from tests.builders import fact, jan, view, write_table
from tests.comparison import get_physical_plan, collect_rows


def find_wide_shuffles(plan):
    return re.findall(
        r"\) Exchange\nInput (?=.*object_name)(?=.*typed_lvl2_name)(.*)\n", plan
    )


def test_resource_series_use_only_dates_from_complete_work_rows(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = pivot.materialize

    def materialize_and_capture(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(pivot, "materialize", materialize_and_capture)
    works = [
        fact(1, 1, "drill"),
        fact(1, 3, "drill", None),
        fact(1, 4, None),
        fact(2, 1, "weld"),
    ]
    facts_df = union_views(view(spark, works), view(spark, [fact(1, 2, "crane", 5.0)]))
    series_df = pivot.build_resource_series(facts_df)
    assert collect_rows(series_df, "dates", "fractions") == [
        ([jan(1), jan(2)], [0.0, 5.0])
    ]
    assert [collect_rows(df, "name") for df in materialized_dfs] == [[("crane",)]]


def test_batch_sums_are_aggregated_in_one_shuffle(spark, tmp_path):
    for name in FACT_VIEWS:
        for amount in (1.0, 2.0):
            write_table(
                tmp_path / name / f"{amount}.parquet", name, [fact(1, 1, name, amount)]
            )
    job = LiveSchedules(spark, str(tmp_path / "job"))
    streams = [
        read_file_stream(spark, str(tmp_path / name), name, 1) for name in FACT_VIEWS
    ]
    job.start(*streams).awaitTermination()
    cells_df = job.result()
    assert len(find_wide_shuffles(get_physical_plan(cells_df))) == 1
    assert sorted(collect_rows(cells_df, "is_work", "fraction")) == [
        (False, 1.5),
        (True, 1.5),
    ]
