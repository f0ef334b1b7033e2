"""Tests that warehouse queries prune partitions by period and shard."""

import datetime

import pytest

from siteledger import NO_LIMIT, SiteHistory, Warehouse
from siteledger.warehouse.layout import Layout
from tests.builders import fact, write_tables
from tests.comparison import assert_same_rows, collect_rows, collect_scan_metrics

LARGE, SMALL = 3, (1, 2, 4, 5, 6, 7, 8)
DAYS = [
    datetime.date(2024, month, day) for month in range(1, 13) for day in (1, 15, 28)
]
MID_NOVEMBER = datetime.date(2024, 11, 15)


def reports(site, date):
    """Return a day's work rows (ten for the large site): weld on one date a year, else drill."""
    welding_day = MID_NOVEMBER if site == LARGE else datetime.date(2024, site, 1)
    work = f"weld {site}" if date == welding_day else "drill"
    return [
        fact(site, date, work, shift + 1.0)
        for shift in range(10 if site == LARGE else 1)
    ]


WORKS = [
    row
    for site in (LARGE, *SMALL)
    for date in (*DAYS, None)
    for row in reports(site, date)
]

#: Crane hours are zero on welding days, so those days pass validation.
RESOURCES = [
    fact(site, date, "crane", hours if work == "drill" else 0.0)
    for site, _, date, work, *_, hours in WORKS
]

#: Monthly row counts per view, for the large site and for all sites.
LARGE_MONTH, MONTH = 3 * 10, 3 * (10 + len(SMALL))


@pytest.fixture(scope="module")
def histories(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("year"),
        works_names_mv=WORKS,
        resource_names_mv=RESOURCES,
        building_objects=[(site, f"Site {site}") for site in (LARGE, *SMALL)],
        object_schedules=[(1, LARGE)],
        object_day=[(1, 1, DAYS[0])],
        resource_usage=[(9, 1, 1.0, None)],
    )
    source = SiteHistory.from_parquet(spark, data_dir)
    path = str(tmp_path_factory.mktemp("stored"))
    Warehouse(spark, path).build(source.tables, Layout(4, "month", (LARGE,)))
    return source, SiteHistory.from_warehouse(spark, path, source.tables)


def count_scanned_rows(histories, query):
    """Return the warehouse rows scanned by a query, asserting its result matches the source's."""
    expected_df, actual_df = map(query, histories)
    rows_scanned = collect_scan_metrics(actual_df, catalog_only=True).rows
    assert_same_rows(actual_df.collect(), expected_rows := expected_df.collect())
    assert expected_rows
    return rows_scanned


@pytest.mark.parametrize(
    "ask, month_rows",
    [
        (lambda history: history.schedules_of([LARGE]).cells, LARGE_MONTH),
        (lambda history: history.search_by_ids([0], [9]).cells, LARGE_MONTH),
        (
            lambda history: history.select("FROM schedule_cells(?)", [LARGE]),
            LARGE_MONTH,
        ),
        (lambda history: history.all_schedules(NO_LIMIT).cells, MONTH),
        (lambda history: history.select("FROM work_cells()"), MONTH),
    ],
)
@pytest.mark.usefixtures("pages_in_plan")
def test_start_date_prunes_earlier_periods(histories, ask, month_rows):
    # Three scans of two months each: the works view for dates, then both views for cells.
    assert (
        count_scanned_rows(histories, lambda history: ask(history.since(MID_NOVEMBER)))
        <= 2 * 3 * month_rows
    )


def test_validated_days_scan_one_period_of_large_site(histories):
    rows_scanned = count_scanned_rows(
        histories, lambda history: history.validated_days([["weld 3"]]).cells
    )
    assert rows_scanned == 2 * LARGE_MONTH


@pytest.mark.parametrize("anchored", [False, True])
def test_pull_prunes_resources_before_first_matching_period(histories, anchored):
    def query(history):
        return history.pull_schedules([["weld 3"]], anchored=anchored).cells

    # One month of works, plus two months of resources scanned twice: for names, then for rows.
    assert count_scanned_rows(histories, query) <= (1 + 2 * 2) * LARGE_MONTH


def test_start_period_is_determined_per_shard(histories):
    _, warehouse_history = histories
    pulls = [["weld 3"], ["weld 2"], ["weld 7"], ["never done"]]
    count_scanned_rows(histories, lambda history: history.pull_schedules(pulls).cells)
    days = warehouse_history.pull_index.exact_days(pulls)
    _, resources = warehouse_history.facts.views_around_days(days, later_resources=True)
    site_dates = collect_rows(resources, "object_id", "date")
    assert min(date for site, date in site_dates if site == LARGE) == datetime.date(
        2024, 11, 1
    )
    assert min(date for site, date in site_dates if site == 2) == datetime.date(
        2024, 2, 1
    )


def test_pull_without_matching_days_returns_no_cells(histories):
    _, warehouse_history = histories
    assert warehouse_history.pull_schedules([["never done"]]).cells.isEmpty()
    assert warehouse_history.validated_days([["never done"]]).cells.isEmpty()


@pytest.mark.parametrize(
    "statement, values, most",
    [
        ("SELECT * FROM works_names_mv WHERE date = ?", [MID_NOVEMBER], 4 + 1),
        ("SELECT * FROM resource_names_mv WHERE object_id = ?", [LARGE], 12 + 1),
        (
            "SELECT * FROM works_names_mv WHERE object_id = ? AND date = ?",
            [5, MID_NOVEMBER],
            1,
        ),
        ("FROM schedule_cells(?)", [5], 3 * 12),
    ],
)
def test_site_or_date_predicate_prunes_partitions(histories, statement, values, most):
    _, warehouse_history = histories
    count_scanned_rows(histories, lambda history: history.select(statement, values))
    assert (
        0
        < collect_scan_metrics(warehouse_history.select(statement, values)).partitions
        <= most
    )


def test_unfiltered_views_include_null_date_rows(histories):
    _, warehouse_history = histories
    for actual_df, expected_rows in zip(
        warehouse_history.facts.views(), (WORKS, RESOURCES)
    ):
        assert_same_rows(collect_rows(actual_df), expected_rows)
