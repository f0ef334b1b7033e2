"""Tests for table binding, ad hoc SQL, stored tables, JSON replies and databases."""

import datetime
import json
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from siteledger import Level, SchemaError, SiteHistory, Tables
from siteledger.model import BIGINT, FACT_COLUMNS, STRING, schema
from siteledger.sources.replies import ReplyStore
from siteledger.sources.store import KeyedTable, StoredTable
from siteledger.sources.tables import create_local_dataframe
from tests.builders import EDGE_CASE_NAMES, fact, make_tables, view
from tests.comparison import assert_same_rows, collect_rows

KEY_VALUE_SCHEMA = schema(key=BIGINT, value=STRING)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, KEY_VALUE_SCHEMA)


def test_all_schema_errors_are_reported(spark):
    invalid_df = (
        view(spark, []).drop("fraction").withColumn("date", F.lit("2024-01-01"))
    )
    with pytest.raises(
        SchemaError, match="date is string, not date; fraction is missing"
    ):
        Tables.from_frames(spark, {"works_names_mv": invalid_df}).works_names_mv


def test_narrower_types_are_widened_and_extra_columns_kept(spark):
    narrow_df = spark.createDataFrame(
        [(1, "drill", True)], "id int, name string, active boolean"
    )
    works_df = Tables.from_frames(spark, {"works": narrow_df}).works
    assert works_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("active", "boolean"),
    ]


def test_catalog_supports_one_table_per_level(spark):
    for level in Level:
        entries_df = create_local_dataframe(
            spark, [(1, level.name)], schema(id=BIGINT, name=STRING)
        )
        entries_df.createOrReplaceGlobalTempView(level.table)
    history = SiteHistory(Tables.from_catalog(spark, "global_temp").with_level_tables())
    assert collect_rows(history.work_names(Level.TYPED_LVL2)) == [("TYPED_LVL2",)]


def test_query_parameters_prevent_sql_injection(spark):
    # Synthetic SQL injection payload: it would change the statement if interpolated into it.
    name = "x' OR '1'='1\t--\n"
    history = SiteHistory(make_tables(spark, works=[(1, name), (2, "x"), (3, name)]))
    result_df = history.select(
        "SELECT id FROM Works WHERE name = :n ORDER BY id DESC;", {"n": name}
    )
    assert result_df.columns == ["id"] and collect_rows(result_df) == [(3,), (1,)]


def test_select_rejects_ddl_and_unknown_columns(spark):
    history = SiteHistory(make_tables(spark))
    with pytest.raises(ParseException):
        history.select("DROP VIEW works")
    with pytest.raises(AnalysisException, match="colour"):
        history.select("SELECT colour FROM works")


def test_replace_supersedes_rows_without_deleting_files(spark, pairs, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by=["key"])
    assert table.read().isEmpty()
    table.replace(pairs((1, "a")))
    table.append(pairs((2, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.upper("value")))
    assert sorted(collect_rows(table.read())) == [(1, "A"), (2, "B")]
    assert sorted(collect_rows(snapshot_df)) == [(1, "a"), (2, "b")]
    assert len(table.superseded()) == 2
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_is_not_committed_and_can_be_retried(spark, pairs, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(pairs((1, "a")), 0)
    with pytest.raises(Exception, match="stopped"):
        table.append(
            pairs((2, "b")).repartition(2).where(F.raise_error("stopped").isNull()), 1
        )
    assert collect_rows(table.read()) == [(1, "a")]
    assert table.append(pairs((2, "b")), 1)
    assert not table.append(pairs((2, "b")), 1)
    assert sorted(collect_rows(table.read())) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("unique", [True, False])
def test_upserts_replace_keys_across_compactions(spark, pairs, tmp_path, unique):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        key=["key"],
        unique=unique,
        compact_after=2,
    )
    expected = {}
    for batch_id, changes in enumerate(
        [{1: "a", 2: "b"}, {2: None, 3: "c"}, {1: "d"}, {}, {3: "e"}]
    ):
        table.upsert(pairs(*changes.items()), batch_id)
        expected |= changes
        assert_same_rows(collect_rows(table.read()), expected.items())
        assert len(table.commits()) <= 2
    assert len(table.superseded()) == len(list(tmp_path.glob("*/*"))) - 2


@pytest.mark.parametrize("unique", [True, False])
def test_compaction_merges_small_commits_and_skips_large_old_commit(
    spark, pairs, tmp_path, unique
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        key=["key"],
        unique=unique,
        compact_after=3,
    )
    expected = {key: str(7**key % 10**30) for key in range(2000)}
    table.replace(pairs(*expected.items()))
    [base_commit] = table.commits()
    for changes in [{1: "a", 2: "b"}, {2: None, -1: "c"}, {1: "d"}, {3: "e"}]:
        table.upsert(pairs(*changes.items()))
        expected |= changes
    assert_same_rows(collect_rows(table.read()), expected.items())
    assert [(commit.first, commit.number) for commit in table.commits()] == [
        (0, 0),
        (1, 3),
        (4, 4),
    ]
    assert table.commits()[0] == base_commit


def test_sums_count_each_write_once_across_compactions(spark, tmp_path):
    ones_df = spark.range(2).withColumn("total", F.lit(1).cast("bigint"))
    table_options = {"key": ["id"], "combine": F.sum, "compact_after": 3}
    table = KeyedTable(spark, str(tmp_path), ones_df.schema, **table_options)
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        table.append(ones_df, batch_id)
    assert sorted(collect_rows(table.read())) == [(0, 6), (1, 6)]


def test_upsert_replaces_all_rows_for_key(spark, pairs, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"], unique=False
    )
    table.replace(pairs((1, "a"), (1, "b"), (1, "c"), (2, "d"), (None, "e")))
    table.upsert(pairs((1, "f"), (1, "f")))
    assert_same_rows(
        collect_rows(table.read()), [(1, "f"), (1, "f"), (2, "d"), (None, "e")]
    )


def test_valid_replies_are_parsed_and_invalid_replies_quarantined_unchanged(
    spark, tmp_path
):
    facts = [(*fact(1, 1, name, 0.1), True) for name in EDGE_CASE_NAMES]
    facts += [
        (*fact(2, day, None, None), False)
        for day in (None, datetime.date(1899, 12, 30))
    ]
    columns = [*FACT_COLUMNS, "is_work"]
    valid_lines = [
        json.dumps(dict(zip(columns, row)), default=str, ensure_ascii=False)
        for row in facts
    ]
    # Corrupted on purpose for the test.
    invalid_lines = [
        valid_lines[0][:-1],
        valid_lines[0].replace("0.1", '"much"'),
        valid_lines[0].replace("2024-01-01", "2024-02-31"),
        valid_lines[0].replace("2024-01-01", "2024-1-1 or so"),
        valid_lines[0] + valid_lines[1],
        valid_lines[0] + " and more",
        f"[{valid_lines[0]}]",
        '{"detail": "Not Found"}',
        " <html>502</html> ",
    ]
    input_file = tmp_path / "inbox.jsonl"
    input_file.write_text(
        "\n".join([*invalid_lines, "", *valid_lines]), encoding="utf-8"
    )
    store = ReplyStore(spark, str(tmp_path / "store"))
    store.load(str(input_file))
    assert_same_rows(
        collect_rows(store.quarantine()), [(line,) for line in invalid_lines]
    )
    assert_same_rows(collect_rows(store.facts()), facts)


@pytest.fixture(scope="module")
def stored_works():
    """Return skewed work rows: half share one date, and some have a placeholder or null date."""
    days = [None, datetime.date(1899, 12, 30), datetime.date(1970, 1, 1), *range(1, 40)]
    uniform_rows = [fact(site, day, "drill") for site in range(5) for day in days]
    return uniform_rows + [
        fact(site, 20, name, None) for site in range(12) for name in EDGE_CASE_NAMES
    ]


def test_reloading_directory_ingests_only_new_files(spark, tmp_path):
    store = ReplyStore(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("first", "first", "second"):
        (input_dir / name).write_text('{"object_id": 1, "is_work": true}')
        store.load(str(input_dir))
    assert store.facts().count() == 2
