"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

import contextlib
import io
import math
import uuid
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in statement:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        return connection.sql(statement).to_arrow_table()


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Return the result of `run_sql` as plain tuples."""
    return arrow_to_tuples(run_sql(statement, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan, which is the final plan if it has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class ScanMetrics(NamedTuple):
    """Metrics summed over all file scans in a query."""

    rows: int
    files: int
    partitions: int


def collect_scan_metrics(df: DataFrame, catalog_only: bool = False) -> ScanMetrics:
    """Run a query and sum its file scan metrics, optionally for catalog tables only."""

    def iter_scan_metrics(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec" and (
            node.tableIdentifier().nonEmpty() or not catalog_only
        ):
            metrics = map(
                node.metrics().get, ("numOutputRows", "numFiles", "numPartitions")
            )
            yield [
                metric.get().value() if metric.isDefined() else 0 for metric in metrics
            ]
        elif node_type == "AdaptiveSparkPlanExec":
            yield from iter_scan_metrics(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_scan_metrics(node.plan())
        for i in range(node.children().size()):
            yield from iter_scan_metrics(node.children().apply(i))

    df.collect()
    return ScanMetrics(
        *map(sum, zip(*iter_scan_metrics(df._jdf.queryExecution().executedPlan())))
    )


@contextlib.contextmanager
def jobs_of(spark):
    """Yield a list that is populated on exit with the ids of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's, ignoring row order; return the row count."""
    expected = run_sql(statement, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(collect_rows(result), arrow_to_tuples(expected))
    return expected.num_rows


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as plain tuples, optionally selecting only ``columns``."""
    return arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert the rows of an Arrow table to plain tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row) -> tuple:
    non_float_values = [repr(value) for value in row if not _contains_float(value)]
    return non_float_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _contains_float(value) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_contains_float, value))
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
