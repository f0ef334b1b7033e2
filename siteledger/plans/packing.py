"""Pack rows before a shuffle so that shared column values are written only once.

``collect_list`` would do the same, but it first sorts all the wide rows in a task, and the spill
from that sort cancels out the shuffle savings.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.plans.workers import distribute_library

#: Per-task sizes in bytes: the input buffer, and the threshold at which packed rows are flushed.
_INTAKE_BYTES, _HELD_BYTES = 48 << 20, 128 << 20


def packed(df: DataFrame, own: Sequence[str]) -> DataFrame:
    """Combine rows that differ only in the ``own`` columns, collecting those columns into arrays.

    This runs without a shuffle and in bounded memory, so a group may produce several packed rows.
    The output is clustered by the leading columns, which improves shuffle compression.
    """
    distribute_library(df.sparkSession)
    shared = df.drop(*own).columns
    singletons = df.select(
        *shared, *[F.array(name).alias(_list_column_name(name)) for name in own]
    )
    pack = partial(
        _pack_batches, shared=shared, intake_bytes=_INTAKE_BYTES, held_bytes=_HELD_BYTES
    )
    return singletons.mapInArrow(pack, singletons.schema.toNullable())


def unpack_rows(packed_df: DataFrame, own: Sequence[str]) -> DataFrame:
    """Explode the output of `packed` back into the original rows, including duplicates."""
    list_columns = list(map(_list_column_name, own))
    return packed_df.select(
        *packed_df.drop(*list_columns).columns,
        F.inline(F.arrays_zip(*list_columns)).alias(*own),
    )


def _list_column_name(column: str) -> str:
    return f"_{column}s"


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    shared: list[str],
    intake_bytes: int,
    held_bytes: int,
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for table in _buffer_batches(batches, intake_bytes):
        buffer = [_merged(pa.concat_tables([*buffer, _coded(table)]), shared)]
        if buffer[0].nbytes >= held_bytes:
            yield from _decode_packs(buffer.pop(), shared)
    if buffer:
        yield from _decode_packs(buffer.pop(), shared)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _coded(table: pa.Table) -> pa.Table:
    """Dictionary-encode the string columns so that each distinct value is stored once."""
    string_types = (pa.string(), pa.large_string())
    columns = [
        c.dictionary_encode() if c.type in string_types else c for c in table.columns
    ]
    return pa.table(columns, table.column_names)


def _merged(table: pa.Table, shared: list[str]) -> pa.Table:
    """Group packed rows by the ``shared`` columns and concatenate their lists."""
    table = table.unify_dictionaries().combine_chunks()
    indexed = table.select(shared).append_column(
        "_place", pa.array(np.arange(len(table)))
    )
    groups = indexed.group_by(shared, use_threads=False).aggregate([("_place", "list")])
    merged = groups.select(shared)
    row_indices = groups["_place_list"].combine_chunks()
    for name in table.drop_columns(shared).column_names:
        lists = table[name].take(row_indices.flatten()).combine_chunks()
        offsets = lists.offsets.take(row_indices.offsets)
        concatenated = pa.ListArray.from_arrays(offsets, lists.values, lists.type)
        merged = merged.append_column(name, concatenated)
    return merged


def _decode_packs(table: pa.Table, shared: list[str]) -> Iterator[pa.RecordBatch]:
    table = table.combine_chunks()
    keys = [table[name].combine_chunks() for name in shared]
    sort_keys = pa.table(
        [c.indices if pa.types.is_dictionary(c.type) else c for c in keys], shared
    )
    order = pc.sort_indices(sort_keys, [(name, "ascending") for name in shared])
    for batch in table.take(order).to_batches(max_chunksize=10_000):
        columns = [
            c.dictionary_decode() if pa.types.is_dictionary(c.type) else c
            for c in batch
        ]
        yield pa.record_batch(columns, batch.schema.names)
