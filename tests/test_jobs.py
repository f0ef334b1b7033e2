"""Tests that write jobs are idempotent and can resume after an interruption."""

import csv
import io
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siteledger import SiteHistory, Tables, cli
from siteledger.jobs import repairs, sheets
from siteledger.jobs.fact_views import StoredViews, store_facts
from siteledger.jobs.miss_log import open_miss_log
from siteledger.jobs.sheets import read_sheets, write_sheets
from siteledger.model import FACT_COLUMNS, PIVOT_KEYS
from siteledger.operators.journal import resource_facts
from siteledger.operators.schedules import get_schedule_rows, build_schedules
from siteledger.quality.journal import check_foreign_keys, get_quarantine_table
from tests.builders import (
    EDGE_CASE_NAMES,
    fact,
    jan,
    make_tables,
    view,
    write_table,
    write_tables,
)
from tests.comparison import assert_same_rows, collect_rows, sql_rows, arrow_to_tuples


@pytest.fixture
def awkward(spark):
    rows = [
        fact(1, day, name, amount, measurement_unit=name)
        for name in EDGE_CASE_NAMES
        for day, amount in ((31, 1 / 3), (60, 0.0))
    ]
    return make_tables(spark, works_names_mv=rows)


def test_store_facts_overwrites_table(spark, tmp_path):
    store_facts(view(spark, [fact(1, 1, "drill")]), str(tmp_path))
    rebuilt = store_facts(view(spark, [fact(2, 1, "pile")]), str(tmp_path))
    assert (
        collect_rows(rebuilt)
        == arrow_to_tuples(pq.read_table(tmp_path))
        == [fact(2, 1, "pile")]
    )


def test_refresh_replaces_resubmitted_days_per_view_and_is_idempotent(spark, tmp_path):
    unchanged_rows = [fact(1, 2, "drill"), fact(1, None, "drill")]
    tables = make_tables(
        spark,
        works_names_mv=[fact(1, 1, "drill"), fact(1, 1, "pile"), *unchanged_rows],
        resource_names_mv=[fact(1, 1, "crane")],
        building_objects=[(1, "Site 1")],
        object_schedules=[(5, 1)],
        object_day=[(11, 5, jan(1)), (13, 5, jan(3)), (14, 5, None)],
        works=[(7, "weld")],
        work_levels=[
            (1, level, "weld") for level in ("granulary_name", "processed_name")
        ],
        work_info=[(7, 1, 1, 1, 100.0, "m")],
        work_completeness=[(7, day, 2.0, None) for day in (11, 11, 13, 14)],
    )
    new_rows = [fact(1, day, "weld", 2.0, typed_lvl2_name=None) for day in (1, 1, 3)]
    stored = StoredViews(spark, str(tmp_path))
    stored.copy_from(tables)
    for _ in range(2):
        stored.refresh(tables)
        works, resources = stored.views()
        assert_same_rows(collect_rows(works), unchanged_rows + new_rows)
        assert collect_rows(resources) == [fact(1, 1, "crane")]


def test_foreign_key_violations_are_quarantined_with_full_record(spark, tmp_path):
    tables = make_tables(
        spark,
        building_objects=[(1, "Site 1")],
        object_schedules=[(5, 1), (6, 2), (7, None)],
    )
    check_foreign_keys(tables, str(tmp_path))
    violations = collect_rows(
        get_quarantine_table(spark, str(tmp_path)).read(), "link", "reason", "record"
    )
    assert [
        (foreign_key, reason, json.loads(record))
        for foreign_key, reason, record in sorted(violations)
    ] == [
        (
            "object_schedules.id_building_object",
            "dangling",
            {"id": 6, "id_building_object": 2},
        ),
        (
            "object_schedules.id_building_object",
            "null",
            {"id": 7, "id_building_object": None},
        ),
    ]


def read_sheet_rows(folder):
    (sheet,) = folder.glob("part-*")
    with sheet.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_sheets_have_per_page_dates_and_names_round_trip_through_csv(
    spark, awkward, tmp_path
):
    write_sheets(SiteHistory(awkward).schedules_of([1], page_size=20), str(tmp_path))
    for page, (day, amount) in enumerate([(31, 1 / 3), (60, 0.0)]):
        header, *rows = read_sheet_rows(tmp_path / f"object_id=1/page={page}")
        assert header == [*PIVOT_KEYS, str(jan(day))]
        assert [(row[7], float(row[8])) for row in rows] == [
            (name, amount) for name in sorted(EDGE_CASE_NAMES)
        ]
    second_page = read_sheets(spark, str(tmp_path)).where("page = 1")
    assert sorted(collect_rows(second_page, "position", "name", "dates", "cells")) == [
        (position, name, [jan(60)], [0.0])
        for position, name in enumerate(sorted(EDGE_CASE_NAMES), 1)
    ]


def test_large_sheet_is_written_in_parallel_as_ordered_part_files(
    spark, tmp_path, monkeypatch
):
    names = sorted(
        f"{name}{number}" for name in EDGE_CASE_NAMES for number in range(12)
    )
    rows = [
        fact(1, 1 + index % 2, name, float(index)) for index, name in enumerate(names)
    ]
    history = SiteHistory(
        make_tables(spark, works_names_mv=[*rows[::-1], fact(2, 9, "drill")])
    )
    writer_tasks, original_move = set(), sheets.move

    def record_task_and_move(session, source, target):
        writer_tasks.add(re.search(r"object_id=(\d).*/part-(\d+)", source).groups())
        original_move(session, source, target)

    monkeypatch.setattr(sheets, "move", record_task_and_move)
    write_sheets(history.schedules_of([1, 2]), str(tmp_path), lines_per_part=10)
    assert len({task for site, task in writer_tasks if site == "1"}) >= 6

    parts = sorted(tmp_path.glob("object_id=1/page=0/*"))
    assert [part.name for part in parts] == [
        f"part-{number:05d}.csv" for number in range(23)
    ]
    tables = [
        list(csv.reader(io.StringIO(part.read_bytes().decode(), ""))) for part in parts
    ]
    assert all(
        table[0] == [*PIVOT_KEYS, "2024-01-01", "2024-01-02"] for table in tables
    )
    assert [row[4] for table in tables for row in table[1:]] == names
    reloaded = read_sheets(spark, str(tmp_path)).where("object_id = 1")
    assert sorted(collect_rows(reloaded, "position", "name")) == list(
        enumerate(names, 1)
    )


def test_validated_sheets_contain_only_valid_days_per_site(spark, tmp_path):
    works = [
        fact(10, 1, "drill", 2.0),
        fact(9, 2, "drill", 3.0),
        fact(9, 3, "drill", 0.0),
    ]
    data_dir = write_tables(tmp_path / "data", works_names_mv=works)
    path_args = [
        "--data",
        data_dir,
        "--out",
        str(tmp_path / "out"),
        "--log",
        str(tmp_path / "log"),
    ]
    cli.main(
        ["pull-sheets", "--validated", *path_args, "--pull", "drill", "--pull", "paint"]
    )
    assert read_sheet_rows(tmp_path / "out/pull_id=0") == [
        ["object_id", "work_name", "2024-01-01", "2024-01-02"],
        ["9", "drill", "", "3.0"],
        ["10", "drill", "2.0", ""],
    ]
    assert collect_rows(
        open_miss_log(spark, str(tmp_path / "log")).read(), "works"
    ) == [(["paint"],)]


def test_spark_job_count_does_not_scale_with_sheet_count(spark, tmp_path):
    def count_write_jobs(n_sites):
        rows = [fact(site, 1, "drill") for site in range(n_sites)]
        pivots = SiteHistory(make_tables(spark, works_names_mv=rows)).schedules_of(
            range(n_sites)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"sheets-{n_sites}")
        write_sheets(pivots, str(tmp_path))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(list(tmp_path.glob("object_id=*/page=0/part-*"))) == n_sites
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"sheets-{n_sites}")
        )

    assert count_write_jobs(40) <= count_write_jobs(2) + 1


def test_cli_accepts_pull_and_site_arguments(spark, tmp_path):
    works = [fact(1, 1, "drill", 2.0), fact(1, 1, "pile", 3.0), fact(2, 4, "weld")]
    resources = [fact(1, 2, "crane", 8.0), fact(1, 3, "truck")]
    data_dir = write_tables(
        tmp_path / "data", works_names_mv=works, resource_names_mv=resources
    )
    path_args = ["--data", data_dir, "--out", str(tmp_path / "out")]
    pull_args = ["--pull", "paint", "--pull", "pile", "drill", "--resources", "crane"]
    cli.main(["pull-sheets", *path_args, *pull_args, "--log", str(tmp_path / "log")])
    assert [
        [row[4], *row[8:]] for row in read_sheet_rows(tmp_path / "out/pull_id=1")
    ] == [
        ["name", "2024-01-01", "2024-01-02"],
        ["crane", "", "8.0"],
        ["drill", "2.0", ""],
        ["pile", "3.0", ""],
    ]
    assert collect_rows(
        open_miss_log(spark, str(tmp_path / "log")).read(), "works"
    ) == [(["paint"],)]
    size_args = ["--batch-size", "2", "--page-size", "-1"]
    cli.main(["search-sheets", *path_args, "--sites", "2", "1", *size_args])
    assert [folder.name for folder in (tmp_path / "out").glob("*=*")] == ["batch_id=2"]


def test_resource_facts_fall_back_to_resource_name_for_missing_level(spark):
    tables = make_tables(
        spark,
        building_objects=[(1, "Site 1")],
        object_schedules=[(5, 1), (6, 2)],
        object_day=[(11, 5, jan(1)), (12, 6, jan(1))],
        basic_resources=[(8, "crane", None, "Crane", None, 100.0, "m")],
        resource_usage=[(8, 11, 2.0, None)] * 2
        + [(8, 12, 1.0, None), (9, 11, 1.0, None)],
    )
    assert (
        collect_rows(resource_facts(tables))
        == [fact(1, 1, "crane", 2.0, granulary_name="Crane")] * 2
    )


def test_merging_duplicate_sites_prefers_reports_from_lowest_id(spark, tmp_path):
    def make_yard_fact(site, day, item, amount):
        return fact(site, day, item, amount, object_name="Yard")

    retained_rows = [make_yard_fact(2, 1, None, 1.0)] * 2 + [
        make_yard_fact(3, 2, "a", 4.0),
        make_yard_fact(3, None, "a", 8.0),
    ]
    tables = make_tables(
        spark,
        building_objects=[
            (1, "Yard"),
            (2, "Yard"),
            (3, "Yard"),
            (4, "yard"),
            (5, ""),
            (6, ""),
        ],
        works_names_mv=[
            *retained_rows,
            make_yard_fact(3, 1, None, 16.0),
            make_yard_fact(2, None, "a", 32.0),
        ],
        resource_names_mv=[
            make_yard_fact(3, 1, None, 2.0),
            make_yard_fact(9, 1, "a", None),
        ],
    )
    assert sorted(collect_rows(repairs.merge_sites(tables, str(tmp_path)))) == [
        (1, [2, 3], 1, 5, 1, 46.0, 2.0),
        *[(site, [], 0, 0, 0, 0.0, 0.0) for site in (4, 5, 6)],
        (9, [], 0, 0, 1, 0.0, 0.0),
    ]
    assert (
        collect_rows(tables.with_views_in(str(tmp_path)).works_names_mv, "object_id")
        == [(1,)] * 5
    )


def test_imputes_missing_names_and_preserves_other_values(spark, sample_dir, tmp_path):
    tables = Tables.from_parquet(spark, sample_dir)
    report = collect_rows(repairs.fill_granulary_names(tables, str(tmp_path)))
    not_null_filter = " AND ".join(
        f"{name} NOTNULL" for name in FACT_COLUMNS if name != "granulary_name"
    )
    counts_sql = f"""
        SELECT object_id, name, processed_name, count(*),
            count(*) FILTER ({not_null_filter} AND date >= DATE '1970-01-01')
        FROM works_names_mv WHERE granulary_name IS NULL GROUP BY ALL"""
    assert_same_rows(
        [(*row[:3], *row[4:]) for row in report], sql_rows(counts_sql, sample_dir)
    )
    assert all(
        (name is None) == (predicted is None) for _, name, _, predicted, *_ in report
    )
    modes_sql = (
        "SELECT processed_name, mode(granulary_name) FROM works_names_mv GROUP BY ALL"
    )
    modes = dict(sql_rows(modes_sql, sample_dir))
    matches_mode = [
        row[3] == modes[row[2]] for row in report if row[1] and row[2] and modes[row[2]]
    ]
    assert sum(matches_mode) >= 0.8 * len(matches_mode) > 0

    original_name = F.when(~F.col("name_was_missing"), F.col("granulary_name"))
    restored = spark.read.parquet(str(tmp_path)).withColumn(
        "granulary_name", original_name
    )
    assert_same_rows(
        collect_rows(restored, *FACT_COLUMNS), collect_rows(tables.works_names_mv)
    )


def test_small_sheets_are_written_without_per_file_renames(
    spark, awkward, tmp_path, monkeypatch
):
    pivots = SiteHistory(awkward).schedules_of([1], page_size=20)

    def write_and_read(folder):
        write_sheets(pivots, str(folder))
        files = {
            file.relative_to(folder): file.read_bytes()
            for file in folder.rglob("part*.csv")
        }
        return files, sorted(collect_rows(read_sheets(spark, str(folder))))

    with monkeypatch.context() as patch:
        patch.setattr(sheets, "move", lambda *_: pytest.fail("A part was renamed"))
        direct_output = write_and_read(tmp_path / "by tasks")
    monkeypatch.setattr(sheets, "direct_root", lambda *_: None)
    assert len(direct_output[0]) == 2 and direct_output == write_and_read(
        tmp_path / "by_spark"
    )
