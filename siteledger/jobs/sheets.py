"""Export any number of pivots in one run, each as a CSV sheet with its own date columns.

Sheets are partitioned by label into directories such as ``object_id=3/page=0``. A sheet starts in
``part-00000.csv`` and, if long, continues in ``part-00001.csv`` and so on. Every part file repeats
the sheet's header: the line columns, then its dates. The Parquet table ``_meta/contents`` is the
manifest of all sheets.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siteledger.jobs.exports import CSV_OPTIONS
from siteledger.jobs.sheet_files import (
    direct_root,
    part_name,
    read_listed_sheets,
    write_whole_sheets,
)
from siteledger.model import STRING, schema
from siteledger.operators.pivot import Pivots, dense_cells
from siteledger.plans.joins import splittable_join
from siteledger.plans.ranking import with_global_row_number
from siteledger.plans.scratch import scratch_scope
from siteledger.sources.files import glob_paths, move
from siteledger.sources.publishing import publish

#: Captures the task's partition ID and file counter from Spark's output file names.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.txt")

_MAX_CONCURRENT_RENAMES = 8


def write_sheets(pivots: Pivots, folder: str, lines_per_part: int = 50_000) -> None:
    """Write one sorted sheet per non-empty pivot, overwriting any existing sheets.

    The number of Spark jobs does not depend on the number of sheets. Sorting and row numbering are
    distributed across all tasks, and no task has to write more than one part of a sheet. On a
    mounted file system, tasks write single-part sheets directly under their final names.
    """
    if lines_per_part < 1:
        raise ValueError("lines_per_part must be positive")
    spark = pivots.all_cells.sparkSession
    label_cols = list(pivots.labels)
    key_cols = [key for key in pivots.keys() if key not in label_cols]

    def write_output(path: str) -> None:
        lines, dates = pivots.lines_and_dates()
        lines = with_global_row_number(lines, [*label_cols, *key_cols], "number")
        line_ranges = lines.groupBy(*label_cols).agg(
            F.min("number").alias("lines_before"), F.count("*").alias("n_lines")
        )
        # A typed null preserves the schema of the line columns, even when there are no sheets.
        line_columns = F.lit(None).cast(lines.select(*key_cols).schema)
        line_ranges.join(dates, label_cols).withColumns(
            {"lines_per_part": F.lit(lines_per_part), "line_columns": line_columns}
        ).write.parquet(f"{path}/_meta/contents")

        manifest = spark.read.parquet(f"{path}/_meta/contents")
        line_index = F.col("number") - F.col("lines_before")
        header = F.concat_ws(
            ",", *map(F.lit, key_cols), F.col("dates").cast("array<string>")
        )
        is_first_in_part = line_index % lines_per_part == 0
        csv_text = F.concat_ws(
            "\n", F.when(is_first_in_part, header), _format_csv_line(lines, key_cols)
        )
        root = direct_root(manifest.select(*label_cols), path)
        needs_spark_writer = F.col("n_lines") > (lines_per_part if root else 0)
        if not manifest.where(needs_spark_writer).isEmpty():
            spark_writer_lines = splittable_join(
                lines, manifest.where(needs_spark_writer), label_cols
            )
            write_parts(
                spark_writer_lines.withColumn(
                    "part", F.floor(line_index / lines_per_part)
                ),
                csv_text,
                path,
            )
        if root:
            write_whole_sheets(
                lines, manifest.where(~needs_spark_writer), label_cols, csv_text, root
            )

    def write_parts(lines: DataFrame, csv_text: Column, path: str) -> None:
        (
            lines.repartitionByRange(
                _get_shuffle_partitions(spark), *label_cols, "part"
            )
            .sortWithinPartitions(*label_cols, "number")
            .select(*label_cols, csv_text)
            .write.partitionBy(*label_cols)
            .save(
                path,
                "text",
                "append",
                maxRecordsPerFile=lines_per_part,
                compression="none",
            )
        )
        _rename_part_files(spark, path, len(label_cols))

    with scratch_scope():
        publish(spark, folder, write_output)


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read sheets as one row per line, with labels, a 1-based ``position`` and the line columns.

    ``dates`` comes from the sheet's header, and ``cells`` holds an amount or null for each date.
    """
    manifest = spark.read.parquet(f"{folder}/_meta/contents")
    labels_df = manifest.select(
        *manifest.columns[: manifest.columns.index("lines_before")]
    )
    if root := direct_root(labels_df, folder):
        return read_listed_sheets(manifest, labels_df.columns, root)
    key_schema = manifest.schema["line_columns"].dataType
    max_dates, lines_per_part = manifest.agg(
        F.max(F.size("dates")), F.max("lines_per_part")
    ).first()
    date_cols = [f"_{i}" for i in range(max_dates or 1)]
    csv_schema = schema(
        schema(**dict.fromkeys([*key_schema.names, *date_cols], STRING)),
        labels_df.schema,
    )
    reader = spark.read.schema(csv_schema).options(
        **CSV_OPTIONS, maxColumns=len(csv_schema) + 1
    )
    # A part file is never split across tasks, so the generated ID follows its line order.
    raw_rows = reader.csv(folder, header=False).select(
        *labels_df.columns,
        *key_schema.names,
        F.expr(f"array_join(array({', '.join(date_cols)}), ',', '')").alias("fields"),
        F.regexp_extract("_metadata.file_name", r"\d+", 0).cast("int").alias("part"),
        F.monotonically_increasing_id().alias("order"),
    )
    part_window = Window.partitionBy(*labels_df.columns, "part").orderBy("order")
    # Sheets narrower than the widest one are read with trailing empty fields.
    dates = F.array_remove(F.split("header", ","), "")
    amounts = F.slice(F.split("fields", ","), 1, F.size(dates))
    cells = F.transform(amounts, lambda text: F.when(text != "", text.cast("double")))
    return (
        raw_rows.fillna("", subset=key_schema.names)
        .withColumn("line", F.row_number().over(part_window) - 1)
        .withColumn("header", F.first("fields").over(part_window))
        .where(F.col("line") > 0)
        .select(
            *labels_df.columns,
            (F.col("part") * (lines_per_part or 0) + F.col("line")).alias("position"),
            *[F.col(key.name).cast(key.dataType) for key in key_schema],
            dates.cast("array<date>").alias("dates"),
            cells.alias("cells"),
        )
    )


def drop_empty_cells(sheets: DataFrame) -> DataFrame:
    """Drop null cells and their dates from `read_sheets` output; add each sheet's ``n_dates``."""
    return sheets.withColumns(
        {
            "dates": F.filter("dates", lambda _, i: F.isnotnull(F.col("cells")[i])),
            "cells": F.array_compact("cells"),
            "n_dates": F.size("dates"),
        }
    )


def _format_csv_line(lines: DataFrame, key_cols: list[str]) -> Column:
    def format_field(name: str) -> Column:
        if not isinstance(lines.schema[name].dataType, StringType):
            return F.col(name).cast("string")
        return F.concat(
            F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')
        )

    amounts = F.array_join(dense_cells().cast("array<string>"), ",", "")
    return F.concat_ws(",", *map(format_field, key_cols), amounts)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _rename_part_files(spark: SparkSession, path: str, depth: int) -> None:
    """Rename each sheet's text files to sequentially numbered CSV part files.

    The files come from the text writer because Spark's CSV writer requires a fixed column count.
    """

    def sort_key(file: str) -> tuple:
        return dirname(file), *map(
            int, _PART_FILE_PATTERN.fullmatch(basename(file)).groups()
        )

    part_files = sorted(
        glob_paths(spark, path, "*=*/" * depth + "part-*.txt"), key=sort_key
    )
    renames = [
        (f"{path}/{file}", f"{path}/{sheet_dir}/{part_name(part_index)}")
        for sheet_dir, sheet_parts in groupby(part_files, dirname)
        for part_index, file in enumerate(sheet_parts)
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(lambda paths: move(spark, *paths), renames))
