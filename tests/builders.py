"""Helpers for building small test tables."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from siteledger import Tables
from siteledger.model import FACT_COLUMNS, FACT_SCHEMA, TABLE_SCHEMAS
from siteledger.sources.tables import create_local_dataframe

# Synthetic names that incorrect quoting, escaping or trimming could corrupt.
EDGE_CASE_NAMES = (
    "",
    " ",
    " padded ",
    'say "when", twice',
    '"',
    "Watchman's hut",
    "in\\out; 50%",
    "ends in \\",
    "two\nlines",
    "dos\r\nlines",
    "mac\rlines",
    "tab\there",
    "#hash",
    "null",
    "\\N",
    "Свая Ø325×8, №1",
    "no\u00a0break",
    "\ufeffmarked",
    "\U0001f3d7 crane",
)


def jan(day):
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=day - 1)


def fact(object_id, day, item_name, fraction=1.0, **overrides):
    """Build a fact row with ``item_name`` as the name at every level, then apply column ``overrides``."""
    row = {
        "object_id": object_id,
        "object_name": f"Site {object_id}",
        "date": jan(day) if isinstance(day, int) else day,
        "name": item_name,
        "processed_name": item_name,
        "granulary_name": item_name,
        "typed_lvl2_name": item_name,
        "physical_volume": 100.0,
        "measurement_unit": "m",
        "fraction": fraction,
    } | overrides
    return tuple(row[column] for column in FACT_COLUMNS)


def view(spark, rows):
    """Create a fact view DataFrame from the given rows."""
    return create_local_dataframe(spark, rows, FACT_SCHEMA)


def make_tables(spark, **table_rows):
    """Create input tables from the given rows; unspecified tables are empty."""
    return Tables(
        spark,
        lambda name: create_local_dataframe(
            spark, table_rows.get(name, []), TABLE_SCHEMAS[name]
        ),
    )


def write_table(path, table_name, rows):
    """Write rows as one Parquet file with the schema of ``table_name``."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **table_rows):
    """Write all input tables to ``folder``; unspecified tables are empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, table_rows.get(table_name, [])
        )
    return str(folder)


def get_file_mtimes(folder):
    """Return the modification time of each file under ``folder``."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }
