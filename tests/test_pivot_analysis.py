"""Tests for applying a user-defined function to each pivot."""

import pandas as pd
import pytest
from pyspark.errors import PythonException

from siteledger import SiteHistory
from siteledger.analytics.companions import find_most_correlated_resources
from tests.builders import fact, make_tables
from tests.comparison import assert_same_rows, jobs_of, collect_rows


def make_history(spark, works, resources=()):
    return SiteHistory(
        make_tables(spark, works_names_mv=works, resource_names_mv=resources)
    )


@pytest.fixture
def as_text():
    """Return a pivot-to-CSV function, nested so that it is pickled by value for the executors."""
    return lambda pivot: pd.DataFrame({"text": [pivot.round(9).to_csv()]})


def test_job_count_does_not_grow_with_pivot_count(spark, as_text):
    def count_jobs(n_sites):
        history = make_history(
            spark, [fact(site, 1, "drill") for site in range(n_sites)]
        )
        with jobs_of(spark) as jobs:
            result = collect_rows(
                history.schedules_of(range(n_sites)).apply(as_text, "text string")
            )
        assert len(result) == n_sites
        return len(jobs)

    assert count_jobs(200) <= count_jobs(2) + 1


def test_apply_to_pull_split_by_site_allows_empty_results(spark):
    works = [
        fact(1, 1, "drill", 2.0),
        fact(1, 3, "drill", 3.0),
        fact(2, 2, "drill", 0.0),
    ]
    pivots = make_history(spark, works).pull_schedules([["drill"]], separate_sites=True)

    def get_days_with_progress(pivot):
        return pivot.iloc[:, 8:].melt(var_name="day").query("value > 0")

    result = pivots.split_by("object_id").apply(
        get_days_with_progress, "value double, day string"
    )
    assert sorted(collect_rows(result)) == [
        (0, 1, 2.0, "2024-01-01"),
        (0, 1, 3.0, "2024-01-03"),
    ]


def test_error_messages_identify_pivot(spark, as_text):
    pivots = make_history(
        spark, [fact(7, day, "drill") for day in range(1, 40)]
    ).schedules_of([7])
    with pytest.raises(
        PythonException, match=r"(?s)KeyError: 'colour'.*'object_id': 7, 'page': 0"
    ):
        pivots.apply(lambda pivot: pivot["colour"], "colour string").collect()
    with pytest.raises(
        PythonException, match=r"PivotTooLarge: The pivot {'object_id': 7"
    ):
        pivots.apply(as_text, "text string", max_cells=100).collect()
    with pytest.raises(ValueError, match="page labels the pivots"):
        pivots.apply(as_text, "page int")


def test_finds_most_correlated_resource_per_work(spark):
    def make_series(name, *amounts):
        return [
            fact(1, day, name, float(a))
            for day, a in enumerate(amounts, 1)
            if a is not None
        ]

    works = [
        *make_series("rising", None, 1, 2),
        *make_series("falling", 3, 2, 1),
        *make_series("flat", 5, 5, 5),
    ]
    works += make_series("peak", 0, 1, 0)
    resources = [
        *make_series("truck", 0, 4, 8),
        *make_series("crane", 1, 2, 3),
        *make_series("always", 8, 8, 8),
    ]
    result = find_most_correlated_resources(
        make_history(spark, works, resources).schedules_of([1])
    )
    assert_same_rows(
        collect_rows(result, "name", "n_dates", "resource_name", "correlation"),
        [
            ("rising", 3, "crane", 1.0),
            ("falling", 3, "crane", -1.0),
            ("peak", 3, "crane", 0.0),
            ("flat", 3, None, None),
        ],
    )
