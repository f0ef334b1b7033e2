"""Tests for table functions in user SELECT statements and for session state after a query."""

import re

import pytest
from pyspark.errors import AnalysisException

from siteledger import SiteHistory, Tables
from siteledger.operators import pulls
from tests.builders import fact, jan, make_tables, view
from tests.comparison import get_physical_plan, collect_rows


def session_state(spark):
    return [
        sorted(collect_rows(spark.sql(f"SHOW {kind}")))
        for kind in ("VIEWS", "USER FUNCTIONS")
    ]


def test_table_functions_accept_parameters_and_use_default_level(spark):
    works = [
        fact(1, 1, "it's", 2.0),
        fact(1, 1, "it's", 5.0),
        fact(1, 2, "it's"),
        fact(1, 2, "b"),
    ]
    statement = """
        SELECT date, work_name, fraction
        FROM exact_days(array(:work, NULL, :work)) JOIN work_cells() USING (object_id, date)"""
    result_df = SiteHistory(make_tables(spark, works_names_mv=works)).select(
        statement, {"work": "it's"}
    )
    assert collect_rows(result_df) == [(jan(1), "it's", 3.5)]


def test_select_preserves_session_state_and_cached_tables(spark):
    works_df = view(spark, [fact(1, 1, "drill")]).repartition(1).cache()
    derived_df = works_df.select("*").cache()
    history = SiteHistory(Tables.from_frames(spark, {"works_names_mv": works_df}))
    state_before = session_state(spark)
    result_df = history.select(
        "FROM works_names_mv JOIN exact_days(array('drill')) USING (date)"
    )
    with pytest.raises(AnalysisException):
        history.select("SELECT colour FROM works_names_mv, exact_days(array('drill'))")
    assert session_state(spark) == state_before
    assert works_df.storageLevel.useMemory and derived_df.storageLevel.useMemory
    assert (
        "InMemoryTableScan" in get_physical_plan(result_df) and result_df.count() == 1
    )
    for cached_df in (derived_df, works_df):
        cached_df.unpersist()
