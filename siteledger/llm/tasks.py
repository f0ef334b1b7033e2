"""Helpers for running this package's Arrow and NumPy code inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteledger.plans.workers import distribute_library

#: Target slice size in bytes for text processing. Bounds the size of temporary arrays.
SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the executors and limit the Arrow batch size.

    Does not override a batch size already configured on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))
    distribute_library(spark)


def with_computed_columns(
    rows: DataFrame,
    func: Callable[..., pa.StructArray],
    fields_ddl: str,
    *input_cols: Column,
) -> DataFrame:
    """Add the columns in ``fields_ddl`` by applying ``func`` to ``input_cols`` as an Arrow UDF.

    Other columns never leave the JVM. Existing columns with the same name as an output field
    are replaced.
    """
    prepare_workers(rows.sparkSession)
    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each reference.
    udf = F.arrow_udf(func, f"struct<{fields_ddl}>").asNondeterministic()
    temp_col = unused_column_name(rows)
    result_df = rows.withColumn(temp_col, udf(*input_cols))
    names = result_df.schema[temp_col].dataType.names
    return result_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def map_batches(rows: DataFrame, transform: Callable, schema: str) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of Arrow batches."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(transform, schema)


def map_rows(rows: DataFrame, transform: Callable, schema: str) -> DataFrame:
    """Apply ``transform``, which consumes dicts and yields tuples, to each partition.

    Rows are transferred as Arrow batches. Only a few megabytes are held as Python objects at once.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def transform_batches(batches):
        buffer, buffer_bytes = [], 0
        chunks = (
            batch[i : i + 64] for batch in batches for i in range(0, len(batch), 64)
        )
        for row in transform(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) if isinstance(value, (str, bytes)) else 64 for value in row
            )
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return map_batches(rows, transform_batches, schema)


def unused_column_name(rows: DataFrame, base_name: str = "_result") -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def sanitize_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array without copying the data. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a string or binary array at value boundaries into slices of about ``target_bytes``."""
    _, offsets = flatten_bytes(values)
    starts = np.flatnonzero(
        np.diff(offsets[:-1] // target_bytes, prepend=-1)
    ).tolist() or [0]
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values[start:stop]


def create_file(folder_uri: str, prefix: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file for writing from a task and return its name and output stream.

    The name is unique per attempt, so retried or speculative tasks never write to the same
    file. Writers list their completed files in a manifest, which Spark commits once.
    """
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
    return name, file_system.open_output_stream(
        f"{folder}/{name}", None, buffer_size=1 << 20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is local."""
    file_system, path = fs.FileSystem.from_uri(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)
