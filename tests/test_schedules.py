"""Schedule tests on a small dataset whose results can be verified by hand."""

import datetime

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteledger import NO_LIMIT, CustomLevel, Level, NoSitesFound, SiteHistory
from siteledger.model import PIVOT_KEYS
from siteledger.operators import batching, catalogue, pulls
from siteledger.operators.pivot import build_previews, build_resource_series
from siteledger.operators.schedules import get_schedule_rows
from siteledger.queries.schedules import schedule_pivot_wide
from tests.builders import fact, jan, make_tables, view
from tests.comparison import collect_rows


@pytest.fixture(scope="module")
def history(spark):
    """Sites 1 and 3 share a name. Site 4 has a resource but no work."""
    tables = make_tables(
        spark,
        works_names_mv=[
            *[fact(1, 1, "drill", amount) for amount in (2.0, 2.0, 8.0)],
            fact(1, 1, "pile", 5.0),
            fact(1, 2, "drill", 1.0),
            *[fact(1, 4, item, 3.0) for item in ("drill", "pile", "weld")],
            fact(1, 5, "drill", 6.0),
            fact(1, 5, "pile", 0.0),
            fact(1, 5, None, 9.0),
            fact(2, 2, "drill", 7.0),
            fact(2, datetime.date(1969, 12, 31), "pile", 1.0),
            fact(3, 2, "drill", 5.0, object_name="Site 1"),
        ],
        resource_names_mv=[
            *[fact(1, day, "crane", float(day)) for day in (0, 1, 3, 6)],
            fact(2, 3, "truck", 4.0),
            fact(4, 2, "crane", 1.0),
        ],
        building_objects=[(site, f"Site {site}") for site in (1, 2, 3, 4)],
        object_schedules=[(10 + site, site) for site in (1, 2, 3, 4)],
        object_day=[(100 + site, 10 + site, jan(9)) for site in (1, 2, 3, 4)],
        work_levels=[
            (7, "granulary_name", "Сваи O'Neill"),
            (7, "processed_name", "drill"),
        ],
        work_info=[(50, 7, None, None, 1.0, "m"), (51, None, 7, None, 1.0, "m")],
        work_completeness=[
            (50, 101, 1.0, None),
            (50, 102, 1.0, None),
            (51, 103, 1.0, None),
        ],
        basic_resources=[(8, "crane", None, None, None, 1.0, "h")],
        resource_usage=[(8, 101, 1.0, None), (8, 103, 1.0, None)],
    )
    return SiteHistory(tables)


def sites(pivots):
    return {site for (site,) in collect_rows(pivots.cells, "object_id")}


def collect_cells(pivots, item_name, *label_columns):
    return sorted(
        collect_rows(
            pivots.cells.where(F.col("name") == item_name),
            *label_columns,
            "date",
            "fraction",
        )
    )


def test_pivot_sorts_rows_averages_duplicates_and_drops_incomplete_rows(history):
    pivot_df = history.schedules_of([1], page_size=NO_LIMIT).pivot(object_id=1)
    dates = [str(jan(day)) for day in range(1, 6)]
    assert pivot_df.columns == [*PIVOT_KEYS, *dates]
    assert collect_rows(pivot_df, "is_work", "name", *dates) == [
        (False, "crane", 1.0, None, 3.0, None, None),
        (True, "drill", 4.0, 1.0, None, 3.0, 6.0),
        (True, "pile", 5.0, None, None, 3.0, 0.0),
        (True, "weld", None, None, None, 3.0, None),
    ]


def test_resource_rows_can_be_zero_filled_over_given_dates(history):
    wide_df = history.schedules_of([1]).resources_only().wide([jan(3), jan(2)], fill=0)
    assert wide_df.columns == [
        "object_id",
        "page",
        *PIVOT_KEYS,
        "2024-01-02",
        "2024-01-03",
    ]
    assert collect_rows(wide_df, "name", "2024-01-02", "2024-01-03") == [
        ("crane", 0.0, 3.0)
    ]


def test_iteration_yields_each_page_with_only_its_own_dates(history):
    pages = history.schedules_of([2, 4, 1], page_size=6)
    assert [
        (label, pivot_df.columns[len(PIVOT_KEYS) :]) for label, pivot_df in pages
    ] == [
        ({"object_id": 1, "page": 0}, ["2024-01-01", "2024-01-02", "2024-01-03"]),
        ({"object_id": 1, "page": 1}, ["2024-01-04"]),
        ({"object_id": 1, "page": 2}, ["2024-01-05"]),
        ({"object_id": 2, "page": 0}, ["2024-01-02"]),
    ]


def test_sites_in_batch_share_date_range(history):
    assert collect_cells(history.schedules_of([1, 2]), "truck") == []
    batched = history.schedules_of([2, 2, 1], batch_size=2)
    assert collect_cells(batched, "truck", "batch_id") == [(2, jan(3), 4.0)]


def test_sites_with_same_name_merge_within_batch(history):
    schedules = history.all_schedules(page_size=NO_LIMIT, batch_size=NO_LIMIT)
    assert (1, "Site 1", jan(2), 3.0) in collect_cells(
        schedules, "drill", "batch_id", "object_name"
    )


def test_start_date_filters_out_earlier_works(history):
    assert collect_cells(history.schedules_of([2]), "pile") == []
    extended_history = SiteHistory(history.tables, start=datetime.date(1900, 1, 1))
    assert collect_cells(extended_history.schedules_of([2]), "pile") == [
        (datetime.date(1969, 12, 31), 1.0)
    ]


@pytest.mark.parametrize(
    ("search", "found"),
    [
        ({"works": ["Сваи O'Neill", "unknown"]}, {1, 2}),
        ({"works": ["drill"], "level": Level.PROCESSED}, {3}),
        ({"resources": ["crane"]}, {1, 3}),
        ({"works": ["Сваи O'Neill"], "resources": ["crane"]}, {1, 2, 3}),
        (
            {"works": ["Сваи O'Neill"], "resources": ["crane"], "require_both": True},
            {1},
        ),
    ],
)
def test_search_by_names(history, search, found):
    assert sites(history.search_by_names(**search)) == found


def test_search_by_ids_uses_requested_level(history):
    assert sites(history.search_by_ids([7])) == {1, 2}
    assert sites(history.search_by_ids([7], level="processed_name")) == {3}


def test_search_warns_when_no_sites_match(history):
    with pytest.warns(NoSitesFound):
        result = history.search_by_names(
            ["Сваи O'Neill"], require_both=True, batch_size=2
        )
    assert result.cells.isEmpty()


@pytest.mark.parametrize(
    "call",
    [
        lambda history: history.schedules_of([]),
        lambda history: history.schedules_of([1], page_size=0),
        lambda history: history.schedules_of([1], batch_size=-2),
        lambda history: history.schedules_of([1]).pivot(object_id=1),
        lambda history: history.search_by_ids([], [8]),
        lambda history: history.search_by_names([], []),
        lambda history: history.work_names("name"),
        lambda history: history.resource_names("processed"),
    ],
)
def test_invalid_arguments_are_rejected(history, call):
    with pytest.raises(ValueError):
        call(history)


def test_search_by_names_rejects_bare_string(history):
    with pytest.raises(TypeError):
        history.search_by_names("drill")


def test_catalogue_names(history):
    assert collect_rows(history.work_names(Level.PROCESSED)) == [("drill",)]
    assert collect_rows(history.resource_names()) == [("crane",)]


def test_wide_fails_when_dates_exceed_pivot_max_values(history, settings):
    with settings({"spark.sql.pivotMaxValues": "4"}), pytest.raises(
        ValueError, match="4 dates"
    ):
        history.schedules_of([1]).wide()


@limits(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=12), max_size=8), st.integers(1, 9)
)
def test_pagination_matches_greedy_packing(spark, daily_counts, page_size):
    rows, expected = [], []
    for site, counts in enumerate(daily_counts):
        pages = []
        for day, count in enumerate(counts):
            rows += [fact(site, day, "drill")] * count
            if count and (not pages or len(pages[-1]) + count >= page_size):
                pages.append([])
            if count:
                pages[-1] += [day] * count
        expected += [
            (site, page_number, jan(page[0])) for page_number, page in enumerate(pages)
        ]
    pages_df = batching.paginate_by_date(view(spark, rows), page_size)
    assert sorted(collect_rows(pages_df, "object_id", "page", "from_date")) == expected


def test_resource_rows_keep_all_pivot_dates(history):
    resources = history.schedules_of([1]).resources_only()
    expected = (1.0, 0.0, 3.0, 0.0, 0.0)
    dates = [str(jan(day)) for day in range(1, 6)]
    assert collect_rows(resources.pivot(fill=0, object_id=1, page=0), *dates) == [
        expected
    ]
    [(_, page_df)] = resources
    assert collect_rows(page_df.fillna(0.0), *dates) == [expected]
    series_df = build_resource_series(get_schedule_rows(*history.tables.fact_views()))
    assert collect_rows(series_df, "object_id", "dates", "fractions") == [
        (1, [jan(day) for day in range(1, 6)], list(expected))
    ]


def test_wide_drops_rows_without_values_on_requested_dates(history):
    wide_df = history.schedules_of([1]).wide([jan(2), datetime.date(1899, 12, 30)])
    assert collect_rows(wide_df, "name", "1899-12-30", "2024-01-02") == [
        ("drill", None, 1.0)
    ]


def test_preview_shows_first_rows_over_all_dates(history):
    previews_df = build_previews(
        get_schedule_rows(*history.tables.fact_views()), n_lines=2
    )
    assert sorted(
        collect_rows(previews_df, "object_id", "position", "name", "cells")
    ) == [
        (1, 1, "crane", [1.0, None, 3.0, None, None]),
        (1, 2, "drill", [4.0, 1.0, None, 3.0, 6.0]),
        (2, 1, "drill", [7.0]),
        (3, 1, "drill", [5.0]),
    ]


def test_row_limits_and_date_trimming(spark):
    works_df = view(
        spark, [*(fact(1, day, "a") for day in (3, 3, 3, 2, 1, None)), fact(2, 1, "a")]
    )

    def collect_site_days(df):
        return sorted(
            (site, date.day) for site, date in collect_rows(df, "object_id", "date")
        )

    assert collect_site_days(batching.get_earliest_work_rows(works_df, 3)) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
    ]
    assert collect_site_days(batching.drop_last_date(works_df)) == [(1, 1), (1, 2)]
    assert collect_site_days(batching.get_first_page_rows(works_df, 5)) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert len(collect_site_days(batching.get_first_page_rows(works_df, 6))) == 6


def test_custom_level_supports_listings_searches_and_pulls(spark, history):
    names_df = make_tables(spark, works=[(50, "pile"), (51, "drill")]).works
    custom_level = CustomLevel("name", names_df, "id_work")
    assert sorted(collect_rows(history.work_names(custom_level))) == [
        ("drill",),
        ("pile",),
    ]
    assert sites(history.search_by_names(["pile"], level=custom_level)) == {1, 2}
    assert sites(history.search_by_ids([51], level=custom_level)) == {3}
    assert sites(
        history.pull_schedules(
            [["drill", "pile"]], level=custom_level, separate_sites=True
        )
    ) == {1}


def test_names_map_to_levels_and_resolve_to_ids(spark):
    levels = [(1, level.column, level.name) for level in Level]
    levels.append((2, "granulary_name", "GRANULARY"))
    tables = make_tables(
        spark,
        works=[(1, "twice"), (2, "twice"), (3, "half classified")],
        work_levels=levels,
        work_info=[
            (1, 1, 1, 1, 1.0, "m"),
            (2, 2, 1, 1, 2.0, "m"),
            (3, 1, None, 1, 1.0, "m"),
        ],
    )
    expected_mapping = [("twice", "GRANULARY", "TYPED_LVL2", "PROCESSED")]
    assert collect_rows(SiteHistory(tables).name_mapping()) == expected_mapping
    pulls_df = pulls.create_pull_table(spark, [["GRANULARY", "PROCESSED"]], ["crane"])
    assert sorted(collect_rows(catalogue.resolve_names(pulls_df, tables))) == [
        (0, False, "crane", []),
        (0, True, "GRANULARY", [1, 2]),
        (0, True, "PROCESSED", []),
    ]
