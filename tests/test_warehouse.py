"""Tests that warehouse results match the source tables, with minimal scans and rewrites."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siteledger import Level, SiteHistory, Warehouse, cli
from siteledger.operators import pulls, selection
from siteledger.operators.catalogue import get_level_entries
from siteledger.operators.facts import union_views, day_sets
from siteledger.queries.schedules import HEAVY_EQUIPMENT, TRADES
from siteledger.sources import files
from siteledger.warehouse.facts import SiteFacts
from siteledger.warehouse.layout import Layout
from siteledger.warehouse.partitions import FactPartitions
from siteledger.warehouse.pull_index import PullIndex
from siteledger.warehouse.site_index import SiteIndex
from tests.builders import fact, get_file_mtimes, jan, make_tables, view, write_tables
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_scan_metrics,
)

SMALL_LAYOUT = Layout(buckets=4, period="month", large_sites=(3,))
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def sample(spark, sample_dir, tmp_path_factory):
    """Return the source-backed sample history, its warehouse-only version and the warehouse path."""
    warehouse_dir = tmp_path_factory.mktemp("stored")
    source_history = SiteHistory.from_parquet(spark, sample_dir)
    Warehouse(spark, str(warehouse_dir)).build(source_history.tables)
    return (
        source_history,
        SiteHistory.from_warehouse(spark, str(warehouse_dir)),
        warehouse_dir,
    )


@pytest.fixture
def three_sites(spark, tmp_path):
    """Store two January days, one February day and a null date per site, in a path that needs escaping."""
    works = [fact(site, day, "drill") for site in (1, 2, 3) for day in (1, 2, 40, None)]
    facts = SiteFacts(spark, str(tmp_path / "it's a store"))
    facts.build(view(spark, works), view(spark, [fact(1, 1, "crane")]), SMALL_LAYOUT)
    return facts, works


def count_stored_rows(directory):
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def make_work_updates(spark, *rows):
    return union_views(view(spark, rows), view(spark, []))


def get_partition_paths(paths):
    return {"/".join(path.parts[-4:-2]) for path in paths if path.suffix == ".parquet"}


def test_layout_isolates_large_site(sample):
    _, warehouse_history, _ = sample
    assert warehouse_history.facts.partitions.layout().large_sites[0] == 3
    _, large_sites_df = warehouse_history.facts.partitions.tables()
    assert set(collect_rows(large_sites_df.where("shard = -1"), "object_id")) == {(3,)}
    for invalid_kwargs in ({"buckets": 100}, {"period": "decade"}):
        with pytest.raises(ValueError):
            Layout(**invalid_kwargs)


@pytest.mark.usefixtures("pages_in_plan")
def test_site_lookup_scans_only_matching_buckets(sample):
    source_history, warehouse_history, warehouse_dir = sample
    sites = [12, 14, 15, 16]
    cells_df = warehouse_history.schedules_of(sites).cells
    assert set(
        re.findall(r"SelectedBucketsCount: (.*)", get_physical_plan(cells_df))
    ) == {"4 out of 128"}
    assert_same_rows(
        cells_df.collect(), source_history.schedules_of(sites).cells.collect()
    )

    site_files = [
        file
        for file in warehouse_dir.glob("facts/**/*.parquet")
        if set(sites) & set(pq.ParquetFile(file).read(["object_id"])[0].to_pylist())
    ]
    shards = {file.parent.name for file in site_files}
    bucket_files = [
        f for f in warehouse_dir.glob("facts/**/*.parquet") if f.parent.name in shards
    ]
    assert collect_scan_metrics(
        union_views(*warehouse_history.facts.views_of(sites))
    ).files == len(bucket_files)


def test_day_sets_on_bucketed_table_need_no_shuffle(sample):
    source_history, warehouse_history, _ = sample
    bucketed_df, _ = warehouse_history.facts.partitions.tables()
    assert "Exchange" not in get_physical_plan(day_sets(bucketed_df.where("is_work")))
    day_sets_df = warehouse_history.facts.day_sets()
    assert get_physical_plan(day_sets_df).count("hashpartitioning") == 1
    assert_same_rows(
        collect_rows(day_sets_df),
        collect_rows(day_sets(source_history.tables.works_names_mv)),
    )


@pytest.mark.usefixtures("pages_in_plan")
def test_selective_search_scans_under_ten_percent_of_rows(sample, settings):
    source_history, warehouse_history, warehouse_dir = sample
    entries_df = selection.get_reported_entries(source_history.tables).where(
        "catalogue = 'granulary_name'"
    )
    named_entries_df = entries_df.join(
        get_level_entries(source_history.tables.work_levels, Level.GRANULARY), "id"
    )
    sites_by_name_df = named_entries_df.groupBy("name").agg(
        F.collect_set("object_id").alias("sites")
    )
    rare_name = min(
        sites_by_name_df.where(
            "size(sites) = 5 AND NOT array_contains(sites, 3)"
        ).collect()
    ).name
    with settings(NO_BROADCAST):
        cells_df = warehouse_history.search_by_names([rare_name]).cells
        assert (
            0
            < collect_scan_metrics(cells_df).rows
            < count_stored_rows(warehouse_dir / "facts") / 10
        )
    assert "dynamicpruningexpression(shard" in get_physical_plan(cells_df)
    assert_same_rows(
        cells_df.collect(), source_history.search_by_names([rare_name]).cells.collect()
    )


def test_single_pull_scans_one_index_partition_and_few_view_rows(spark, sample):
    source_history, warehouse_history, warehouse_dir = sample
    day_sets_df = day_sets(
        source_history.tables.works_names_mv.where("object_id = 12"), [Level.GRANULARY]
    )
    works = (
        day_sets_df.agg(F.max(F.struct(F.size("day_works"), "day_works")))
        .first()[0]
        .day_works
    )
    pull_df = pulls.create_pull_table(spark, [works[::-1] + works])
    days_df = warehouse_history.pull_index.exact_days(pull_df)
    scan_metrics = collect_scan_metrics(days_df)
    assert (
        scan_metrics.partitions == 1
        and 0 < scan_metrics.rows < count_stored_rows(warehouse_dir / "pulls") / 50
    )
    assert_same_rows(
        days_df.collect(),
        pulls.exact_days(source_history.tables.works_names_mv, pull_df).collect(),
    )

    cells_df = warehouse_history.pull_schedules([works]).cells
    assert (
        collect_scan_metrics(cells_df).rows
        < count_stored_rows(warehouse_dir / "facts") / 10
    )
    assert_same_rows(
        cells_df.collect(), source_history.pull_schedules([works]).cells.collect()
    )


def test_exact_days_match_source_when_pulls_exceed_list_limit(sample, monkeypatch):
    source_history, warehouse_history, _ = sample
    monkeypatch.setattr("siteledger.warehouse.pull_index._LISTED_PULLS", 5)
    expected_df = pulls.exact_days(
        source_history.tables.works_names_mv, source_history.tables.pulls
    )
    assert_same_rows(
        collect_rows(
            warehouse_history.pull_index.exact_days(source_history.tables.pulls)
        ),
        collect_rows(expected_df),
    )


def test_bitmaps_support_full_bigint_site_id_range(spark, tmp_path):
    sites = [
        -(2**63),
        -32769,
        -32768,
        -1,
        *range(34),
        32767,
        32768,
        2**40 + 7,
        2**63 - 1,
    ]
    tables = make_tables(
        spark,
        building_objects=[(site, "Yard") for site in sites],
        object_schedules=list(enumerate(sites)),
        object_day=[(i, i, None) for i in range(len(sites))],
        resource_usage=[(i % 3, i, None, None) for i in range(len(sites))],
    )
    index = SiteIndex(spark, str(tmp_path))
    index.build(tables)
    for resource_id in range(3):
        matched_rows = collect_rows(index.sites_by_ids(resource_ids=[resource_id]))
        assert sorted(site for (site,) in matched_rows) == sites[resource_id::3]


def test_single_day_delivery_rewrites_one_partition_without_stale_files(
    spark, three_sites, tmp_path
):
    facts, works = three_sites
    mtimes_before = get_file_mtimes(tmp_path)
    new_rows = [fact(1, 1, "weld", 2.0)] * 2
    log_df = facts.deliver(
        make_work_updates(spark, *new_rows, fact(1, None, "weld")), 1
    )
    assert collect_rows(log_df) == [(True, 1, jan(1), 1, 2, 2, 4.0)]

    mtimes_after = get_file_mtimes(tmp_path)
    assert get_partition_paths(mtimes_before.keys() ^ mtimes_after.keys()) == {
        "is_work=true/period=2024-01-01"
    }
    assert len(mtimes_before.items() - mtimes_after.items()) == 1
    assert count_stored_rows(tmp_path) == len(works) + 2
    assert_same_rows(collect_rows(facts.views()[0]), works[1:] + new_rows)
    assert collect_rows(facts.views()[1]) == [fact(1, 1, "crane")]

    facts.deliver(make_work_updates(spark, *new_rows), 1)
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_later_deliveries_append_in_any_order_and_refresh_overwrites_them(
    spark, three_sites
):
    facts, works = three_sites
    reports = {2: fact(3, 40, "pile"), 1: fact(3, 40, "weld")}
    unchanged_rows = [row for row in works if row != fact(3, 40, "drill")]
    for delivery_number in (2, 1, 2):
        facts.deliver(
            make_work_updates(spark, reports[delivery_number]), delivery_number
        )
    assert_same_rows(
        collect_rows(facts.views()[0]), [*unchanged_rows, *reports.values()]
    )
    facts.refresh(make_work_updates(spark, reports[1]))
    assert_same_rows(collect_rows(facts.views()[0]), [*unchanged_rows, reports[1]])


def test_partially_failed_delivery_can_be_retried(spark, three_sites, monkeypatch):
    facts, works = three_sites
    new_rows = [fact(1, 1, "weld"), fact(3, 70, "weld")]
    original_write = FactPartitions.write

    def fail_in_one_task(self, rows, layout, full):
        failing_expr = F.when(
            F.col("object_id") == 3, F.raise_error(F.lit("executor lost"))
        )
        original_write(
            self,
            rows.withColumn("name", failing_expr.otherwise(F.col("name"))),
            layout,
            full,
        )

    def fail_catalog_update(self, table, owners):
        raise OSError("catalog lost")

    for method_name, failing_method, expected in [
        ("write", fail_in_one_task, works),
        ("_point", fail_catalog_update, works[1:] + new_rows),
    ]:
        with monkeypatch.context() as patcher, pytest.raises(Exception, match="lost"):
            patcher.setattr(FactPartitions, method_name, failing_method)
            facts.deliver(make_work_updates(spark, *new_rows), 1)
        assert_same_rows(collect_rows(facts.views()[0]), expected)
    facts.deliver(make_work_updates(spark, *new_rows), 1)
    assert_same_rows(collect_rows(facts.views()[0]), works[1:] + new_rows)


def test_new_application_recovers_tables_without_deleting_files(
    spark, three_sites, monkeypatch
):
    facts, works = three_sites
    # Simulate a new application: no catalog entry and no record of which run created the directories.
    spark.sql(f"DROP TABLE {facts.partitions.bucketed_table}")
    monkeypatch.setattr(files, "_made_in_this_run", set())
    facts.deliver(make_work_updates(spark, fact(1, 1, "weld")), 1)
    (superseded_path,) = facts.partitions.superseded()
    assert any(Path(superseded_path.removeprefix("file:")).glob("*.parquet"))
    spark.sql(f"DROP TABLE {facts.partitions.bucketed_table}")
    assert_same_rows(collect_rows(facts.views()[0]), [*works[1:], fact(1, 1, "weld")])


def test_rebuild_overwrites_store(spark, three_sites, tmp_path):
    facts, _ = three_sites
    facts.build(view(spark, [fact(3, 5, "pile")]), view(spark, []))
    assert [collect_rows(df) for df in facts.views_of([3, 1])] == [
        [fact(3, 5, "pile")],
        [],
    ]
    assert count_stored_rows(tmp_path) == 1
    with pytest.raises(FileNotFoundError):
        SiteFacts(spark, str(tmp_path / "nowhere")).views()


def test_update_reindexes_changed_days_including_days_without_names(
    spark, tmp_path, monkeypatch
):
    # Force all signatures to collide so that sets can only be distinguished by their names.
    monkeypatch.setattr(
        "siteledger.warehouse.pull_index._signature", lambda _: F.lit(2**40)
    )
    index = PullIndex(spark, str(tmp_path))
    requested_pulls = [["a"], ["b", "a"], []]
    index.build(day_sets(view(spark, [fact(1, day, "a") for day in (1, 2, 3)])))
    updates_df = view(
        spark, [fact(1, 1, "a"), fact(1, 1, "b"), fact(1, 2, None), fact(1, None, "b")]
    )
    index.update(updates_df)
    mtimes_before_replay = get_file_mtimes(tmp_path)
    index.update(updates_df)
    assert get_file_mtimes(tmp_path) == mtimes_before_replay
    assert sorted(collect_rows(index.exact_days(requested_pulls))) == [
        (0, 1, jan(3), 1),
        (1, 1, jan(1), 2),
    ]
    index.update(view(spark, [fact(1, 1, "a")]))
    assert sorted(collect_rows(index.exact_days(requested_pulls))) == [
        (0, 1, jan(1), 1),
        (0, 1, jan(3), 1),
    ]


def test_cli_keeps_views_and_indexes_in_sync(spark, tmp_path, capsys):
    catalogues = {
        "building_objects": [(1, "Site 1")],
        "object_schedules": [(5, 1)],
        "object_day": [(11, 5, jan(1))],
        "works": [(7, "weld")],
        "work_levels": [(1, level.column, "weld") for level in Level],
        "work_info": [(7, 1, 1, 1, 100.0, "m")],
    }
    initial_dir = write_tables(
        tmp_path / "first", works_names_mv=[fact(1, 1, "drill")], **catalogues
    )
    incremental_dir = write_tables(
        tmp_path / "later", work_completeness=[(7, 11, 2.0, None)], **catalogues
    )
    output_dir = str(tmp_path / "out")
    cli.main(["build-warehouse", "--data", initial_dir, "--out", output_dir])
    cli.main(
        ["deliver", "--data", incremental_dir, "--out", output_dir, "--number", "1"]
    )
    history = SiteHistory.from_parquet(spark, initial_dir, views=output_dir)
    assert collect_rows(
        history.search_by_names(["weld"]).cells, "name", "fraction"
    ) == [("weld", 2.0)]
    assert collect_rows(
        history.pull_schedules([["drill"], ["weld"]]).cells, "pull_id"
    ) == [(1,)]
    capsys.readouterr()
    cli.main(["list-superseded", "--out", output_dir])
    assert capsys.readouterr().out == ""
