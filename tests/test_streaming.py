"""Tests that run each streaming job batch by batch, restarting after each batch and replaying one."""

import datetime

import pytest

from siteledger import Warehouse
from siteledger.operators.pulls import create_pull_table
from siteledger.streaming.job import read_file_stream, prune_to_batch_buckets
from siteledger.streaming.pulls import StandingPulls, StandingSearches
from siteledger.streaming.reports import (
    LatestReports,
    ReportingDelay,
    WarehouseFeed,
    WorkFactFeed,
)
from siteledger.streaming.schedules import LiveSchedules, WorkSpells
from siteledger.warehouse.layout import Layout
from tests.builders import fact, jan, make_tables, view, write_table
from tests.comparison import assert_same_rows, collect_rows

VIEWS = ["works_names_mv", "resource_names_mv"]


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    with settings({"spark.sql.shuffle.partitions": "2"}):
        yield


class BatchFeeder:
    """Feeds a streaming job one micro-batch at a time, restarting the job for each."""

    def __init__(self, spark, base_dir, job_class, table_names, *static_inputs):
        self.folder = base_dir
        self.tables = table_names
        self.static = static_inputs
        self.job = job_class(spark, str(base_dir / "job"))
        self.n_batches = 0

    def deliver(self, *rows_per_table):
        for table, table_rows in zip(self.tables, rows_per_table, strict=True):
            write_table(
                self.folder / table / f"{self.n_batches}.parquet", table, table_rows
            )
        self.n_batches += 1
        return self._run()

    def replay_last_batch(self):
        """Rerun the last batch, simulating a crash between its writes and the checkpoint commit."""
        (self.folder / f"job/checkpoint/commits/{self.n_batches - 1}").unlink()
        return self._run()

    def _run(self):
        spark = self.job.spark
        streams = [
            read_file_stream(spark, str(self.folder / name), name)
            for name in self.tables
        ]
        self.job.start(*streams, *self.static).awaitTermination()
        return self.job.result()


def make_timestamp(day, hour=12):
    return datetime.datetime.combine(jan(day), datetime.time(hour))


def test_each_report_is_joined_or_quarantined_exactly_once(spark, tmp_path):
    tables = make_tables(
        spark,
        building_objects=[(1, "Site 1")],
        object_schedules=[(5, 1)],
        object_day=[(11, 5, jan(1)), (12, 6, jan(2))],
        works=[(7, "weld"), (8, "unclassified")],
        work_info=[(7, None, None, None, volume, "m") for volume in (10.0, 20.0)],
    )
    matched_report = (7, 11, 2.0, make_timestamp(1))
    unmatched_reports = [
        (7, 12, 1.0, None),
        (8, 11, 1.0, make_timestamp(1)),
        (None, None, None, None),
    ]
    feeder = BatchFeeder(spark, tmp_path, WorkFactFeed, ["work_completeness"], tables)
    feeder.deliver([matched_report])
    feeder.deliver([matched_report, *unmatched_reports])
    facts = collect_rows(
        feeder.replay_last_batch(),
        "object_id",
        "name",
        "physical_volume",
        "reported_at",
    )
    assert_same_rows(
        facts, [(1, "weld", volume, make_timestamp(1)) for volume in (10.0, 20.0)] * 2
    )
    assert_same_rows(collect_rows(feeder.job.quarantine.read()), unmatched_reports)


def test_older_report_does_not_overwrite_newer_report(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, LatestReports, ["work_completeness"])
    feeder.deliver(
        [
            (1, 1, 5.0, make_timestamp(3)),
            (2, 1, 9.0, None),
            (3, 1, None, make_timestamp(1)),
            (None, 1, 1.0, None),
        ]
    )
    feeder.deliver(
        [
            (1, 1, 8.0, make_timestamp(2)),
            (2, 1, 1.0, make_timestamp(1)),
            (3, 1, -1.0, make_timestamp(1)),
        ]
    )
    expected = [
        (1, 1, 5.0, make_timestamp(3)),
        (2, 1, 1.0, make_timestamp(1)),
        (3, 1, -1.0, make_timestamp(1)),
    ]
    assert_same_rows(collect_rows(feeder.replay_last_batch()), expected)


def test_delays_are_aggregated_across_batches(spark, tmp_path):
    days_df = make_tables(
        spark, object_day=[(1, 1, jan(2)), (2, 1, jan(11)), (3, 1, None)]
    ).object_day
    feeder = BatchFeeder(
        spark,
        tmp_path,
        ReportingDelay,
        ["work_completeness", "resource_usage"],
        days_df,
    )
    feeder.deliver(
        [(1, 1, 1.0, make_timestamp(10, 23)), (1, 3, 1.0, make_timestamp(10))],
        [(1, 1, 1.0, make_timestamp(9, 0))],
    )
    feeder.replay_last_batch()
    delays_df = feeder.deliver(
        [(1, 2, 1.0, make_timestamp(10, 0)), (1, 1, 1.0, None)], []
    )
    expected = [(True, jan(10), 2, 1, 3.5, 8), (False, jan(9), 1, 0, 7.0, 7)]
    assert_same_rows(collect_rows(delays_df), expected)


def test_resource_appears_when_late_work_extends_date_range(spark, tmp_path):
    columns = ("name", "date", "fraction")
    feeder = BatchFeeder(spark, tmp_path, LiveSchedules, VIEWS)
    cells_df = feeder.deliver(
        [fact(1, 1, "drill", 2.0)] * 2, [fact(1, 3, "crane"), fact(1, 9, "crane")]
    )
    assert collect_rows(cells_df, *columns) == [("drill", jan(1), 2.0)]
    feeder.replay_last_batch()
    cells_df = feeder.deliver([fact(1, 1, "drill", 8.0), fact(1, 4, None)], [])
    assert_same_rows(
        collect_rows(cells_df, *columns),
        [("drill", jan(1), 4.0), ("crane", jan(3), 1.0)],
    )
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_late_row_merges_two_work_spells(spark, tmp_path):
    other_site_spell = (2, jan(1), jan(1), 1, 1)
    feeder = BatchFeeder(spark, tmp_path, WorkSpells, VIEWS[:1])
    spells_df = feeder.deliver(
        [fact(2, 1, "a"), *[fact(1, day, "a") for day in (1, 1, 4, 8)]]
    )
    expected = [(1, jan(1), jan(4), 2, 3), (1, jan(8), jan(8), 1, 1), other_site_spell]
    assert_same_rows(collect_rows(spells_df), expected)
    feeder.deliver([fact(1, 5, "a"), fact(1, 8, "b"), fact(1, 10, "a", 0.0)])
    assert_same_rows(
        collect_rows(feeder.replay_last_batch()),
        [(1, jan(1), jan(8), 4, 6), other_site_spell],
    )


def test_new_work_completes_one_match_and_retracts_another(spark, tmp_path):
    pulls_df = create_pull_table(spark, [["drill"], ["pile", "drill"], []])
    feeder = BatchFeeder(spark, tmp_path, StandingPulls, VIEWS[:1], pulls_df)
    assert collect_rows(feeder.deliver([fact(1, 1, "drill"), fact(2, 1, None)])) == [
        (0, 1, jan(1))
    ]
    assert collect_rows(feeder.deliver([fact(1, 1, "pile")])) == [(1, 1, jan(1))]
    assert collect_rows(feeder.replay_last_batch()) == [(1, 1, jan(1))]
    assert collect_rows(feeder.deliver([fact(1, 1, "weld")])) == []


def test_site_notification_is_emitted_once_when_date_range_changes(spark, tmp_path):
    searches_df = create_pull_table(spark, [["drill", "pile"]], ["crane"])
    feeder = BatchFeeder(spark, tmp_path, StandingSearches, VIEWS, searches_df)
    assert (
        collect_rows(feeder.deliver([fact(1, 5, "drill")], [fact(2, 1, "crane")])) == []
    )
    assert collect_rows(feeder.deliver([], [fact(1, 7, "crane")])) == [
        (0, 1, jan(5), jan(7))
    ]
    feeder.replay_last_batch()
    assert collect_rows(feeder.deliver([fact(1, 2, "pile")], [])) == [
        (0, 1, jan(2), jan(7))
    ]
    assert collect_rows(feeder.job.notices.read().drop("bucket")) == [
        (0, 1, jan(5), jan(7))
    ]


def test_batch_reads_only_its_site_bucket(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, WorkSpells, VIEWS[:1])
    feeder.deliver([fact(1, 1, "drill")])
    (first_site_file,) = tmp_path.glob("job/spells/*/*/bucket=*/*.parquet")
    first_site_file.write_bytes(b"corrupted on purpose for the test")
    feeder.deliver([fact(2, 1, "drill")])
    pruned_df = prune_to_batch_buckets(
        feeder.job.spells.read(), view(spark, [fact(2, 9, "pile")])
    )
    assert collect_rows(pruned_df, "object_id", "dates") == [(2, [jan(1)])]


def test_streamed_reports_are_written_to_stored_views_exactly_once(spark, tmp_path):
    tables = make_tables(
        spark,
        resource_names_mv=[fact(1, 1, "truck"), fact(1, 2, "truck")],
        building_objects=[(1, "Site 1")],
        object_schedules=[(5, 1)],
        object_day=[(11, 5, jan(1))],
        basic_resources=[(8, *["crane"] * 4, 100.0, "m")],
    )
    feeder = BatchFeeder(
        spark, tmp_path, WarehouseFeed, ["work_completeness", "resource_usage"], tables
    )
    Warehouse(spark, feeder.job.folder).facts.build(
        *tables.fact_views(), Layout(buckets=2)
    )
    feeder.deliver([], [(8, 11, 2.0, None)])
    feeder.deliver([], [(8, 11, 3.0, None)])
    expected = [fact(1, 1, "crane", 2.0), fact(1, 1, "crane", 3.0), fact(1, 2, "truck")]
    assert_same_rows(collect_rows(feeder.replay_last_batch().drop("is_work")), expected)
