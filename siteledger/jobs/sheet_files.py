"""Read and write sheets directly from Spark tasks on a mounted file system.

Spark's built-in writer and reader commit, rename and list every file on the driver. With many
small sheets, each in its own directory, that overhead far exceeds the time spent on the data.
"""

import csv
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, Row

from siteledger.model import DATE, DOUBLE, INT, STRING, schema
from siteledger.plans.joins import repartition_for_compute
from siteledger.plans.workers import distribute_library
from siteledger.sources.files import to_absolute_path, to_local_path

_FIELDS_PER_BATCH = 1 << 20
_MAX_FIELD_SIZE = (1 << 31) - 1


def direct_root(labels_df: DataFrame, folder: str) -> str | None:
    """Return the local path of ``folder`` if it is mounted and partitioned by integer labels."""
    is_integral = [
        isinstance(field.dataType, IntegralType) for field in labels_df.schema
    ]
    if not is_integral or not all(is_integral):
        return None
    return to_local_path(to_absolute_path(labels_df.sparkSession, folder))


def write_whole_sheets(
    lines: DataFrame,
    manifest: DataFrame,
    label_cols: list[str],
    csv_text: Column,
    root: str,
) -> None:
    """Write each sheet in ``manifest`` as a single part file of ``csv_text``, sorted by ``number``.

    Each file is written under a temporary name and renamed once complete, so task retries and
    speculative execution are safe.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        temp_name = f".{uuid.uuid4().hex}"
        for sheet_dir, sheet_rows in groupby(rows, itemgetter(0)):
            temp_path = Path(root, sheet_dir, temp_name)
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("wb") as file:
                file.writelines(line + b"\n" for _, line in sheet_rows)
            temp_path.replace(temp_path.with_name(part_name(0)))

    distribute_library(lines.sparkSession)
    # Join after repartitioning to avoid shuffling a copy of the sheet's dates with every line.
    lines_with_dates = repartition_for_compute(lines, *label_cols).join(
        manifest.hint("merge"), label_cols
    )
    sorted_lines = lines_with_dates.sortWithinPartitions(*label_cols, "number")
    sorted_lines.select(
        _sheet_folder(label_cols), csv_text.cast("binary").alias("text")
    ).foreachPartition(write_partition)


def read_listed_sheets(
    manifest: DataFrame, label_cols: Sequence[str], root: str
) -> DataFrame:
    """Read all part files of the sheets listed in ``manifest``; see `sheets.read_sheets`."""
    key_schema = manifest.schema["line_columns"].dataType

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, part in enumerate(batch.to_pylist()):
                part_path = Path(root, part["sheet"], part_name(part["part"]))
                for columns in _read_part_batches(
                    part_path, len(key_schema), part["before"]
                ):
                    label_arrays = [
                        pa.repeat(batch[name][row_index], len(columns[0]))
                        for name in label_cols
                    ]
                    yield pa.record_batch(
                        [*label_arrays, *columns], names=raw_schema.names
                    )

    raw_schema = schema(
        manifest.select(*label_cols).schema,
        schema(position=INT, **dict.fromkeys(key_schema.names, STRING)),
        dates=ArrayType(DATE),
        cells=ArrayType(DOUBLE),
    )
    part_offsets = F.sequence(F.lit(0), F.col("n_lines") - 1, F.col("lines_per_part"))
    parts = manifest.select(
        *label_cols, _sheet_folder(label_cols), F.posexplode(part_offsets)
    )
    distribute_library(manifest.sparkSession)
    repartitioned = repartition_for_compute(
        parts.toDF(*label_cols, "sheet", "part", "before"), "sheet", "part"
    )
    key_casts = {key.name: F.col(key.name).cast(key.dataType) for key in key_schema}
    return repartitioned.mapInArrow(read_partition, raw_schema).withColumns(key_casts)


def part_name(part_index: int) -> str:
    """Return the file name for the given part of a sheet."""
    return f"part-{part_index:05d}.csv"


def _sheet_folder(label_cols: Sequence[str]) -> Column:
    path_segments = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in label_cols
    ]
    return F.concat_ws("/", *path_segments).alias("sheet")


def _read_part_batches(
    part_path: Path, n_keys: int, line_offset: int
) -> Iterator[list[pa.Array]]:
    """Yield a part file's positions, line columns, dates and cells in batches of bounded size."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    with part_path.open(encoding="utf-8", errors="replace", newline="") as file:
        reader = csv.reader(file)
        header = next(reader)
        dates = np.array(header[n_keys:], "datetime64[D]")
        while lines := list(islice(reader, 1 + _FIELDS_PER_BATCH // len(header))):
            indices = np.arange(len(lines) + 1, dtype=np.int32)
            amounts = [
                float(text) if text else None
                for line in lines
                for text in line[n_keys:]
            ]
            yield [
                pa.array(line_offset + indices[1:]),
                *[
                    pa.array(key_values, pa.string())
                    for key_values in islice(zip(*lines), n_keys)
                ],
                pa.ListArray.from_arrays(
                    indices * len(dates), np.tile(dates, len(lines))
                ),
                pa.ListArray.from_arrays(
                    indices * len(dates), pa.array(amounts, pa.float64())
                ),
            ]
            line_offset += len(lines)
