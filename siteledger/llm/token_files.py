"""Read and write token ids as memory-mappable Arrow files of fixed-length training sequences.

An output folder contains ``shards/*.arrow`` and a Parquet ``manifest`` that defines their order.
Each shard is an Arrow IPC file: a stream of record batches followed by a footer with their offsets.
All batches except the last have the same number of rows, and each row is one sequence:

``input_ids``       fixed-size list of ids; 16 bits wide if the vocabulary allows it, else 32
``attention_mask``  fixed-size list of bits, unset for the padding at the end of a shard
``end_mask``        fixed-size list of bits, set on the last token of each document
``doc_ids``         ids of the documents that end in this sequence

Documents are packed contiguously and may span sequences. Document boundaries are stored in a
separate mask because the end-of-document token may also occur inside a text.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.llm.tasks import (
    create_file,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    open_file,
    slice_by_bytes,
    sanitize_text,
)
from siteledger.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from siteledger.plans.joins import repartition_for_compute
from siteledger.sources.files import to_qualified_uri

_MANIFEST_SCHEMA = (
    "shard int, file string, n_docs bigint, n_tokens bigint, n_sequences bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"

#: Target token count per record batch. Readers and writers hold one batch at a time.
_IDS_PER_BATCH = 1 << 20


class TokenSequence(NamedTuple):
    """One training sequence. Its arrays are zero-copy views of the file."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    end_mask: pa.BooleanArray
    doc_ids: pa.Int64Array


class _TokenChunk(NamedTuple):
    """Consecutive token ids, their end-of-document mask, and ids of the documents ending here."""

    ids: np.ndarray
    ends: np.ndarray
    doc_ids: pa.Int64Array


def write_token_files(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    end_id: int,
    sequence_length: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and write the token ids ordered by ``doc_id``.

    Returns the manifest. Texts are range-partitioned by document id in a single shuffle, and each
    partition becomes a shard. Readers use only shards listed in the manifest, so orphan files
    from failed attempts are harmless. Raises an error if the folder already has a manifest.

    A null or empty text produces only ``end_id``. Null ids sort last, ties are broken by a hash
    of the text, and duplicate rows are all written. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    if sequence_length < 1 or not 0 <= end_id <= np.iinfo(TOKEN_ID_DTYPE).max:
        raise ValueError(
            "sequence_length must be positive, and end_id must fit 32 unsigned bits"
        )
    spark = docs_df.sparkSession
    id_dtype = np.uint16 if max(vocabulary.highest_id, end_id) < 1 << 16 else np.uint32
    shards_uri = to_qualified_uri(spark, f"{folder}/shards")
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenChunk]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in slice_by_bytes(batch["text"]):
                data, offsets = flatten_bytes(vocabulary_bc.value.encode(texts))
                end_offsets = offsets[1:] // TOKEN_ID_DTYPE.itemsize
                ids = np.insert(
                    data.view(TOKEN_ID_DTYPE).astype(id_dtype), end_offsets, end_id
                )
                end_mask = np.zeros(len(ids), bool)
                end_mask[end_offsets + np.arange(len(end_offsets))] = True
                yield _TokenChunk(ids, end_mask, doc_ids[: len(texts)])
                doc_ids = doc_ids[len(texts) :]

    def write_partition(batches):
        chunk_size = max(1, _IDS_PER_BATCH // sequence_length) * sequence_length
        sequences = (
            _to_sequence_batch(chunk, sequence_length)
            for chunk in _rechunk(encode_batches(batches), chunk_size)
        )
        if (first_batch := next(sequences, None)) is not None:
            yield _write_shard(
                shards_uri, first_batch.schema, chain([first_batch], sequences)
            )

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_df = (
        docs_df.select(
            F.col(doc_id).cast("bigint").alias("doc_id"),
            sanitize_text(text).alias("text"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    shard_window = Window.orderBy("shard")
    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).withColumns(
        {
            "first_token": F.sum("n_tokens").over(shard_window) - F.col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(shard_window)
            - F.col("n_sequences"),
        }
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    ``start`` is the document's global token offset, excluding padding. ``token_ids`` holds its
    ``n_tokens`` ids, including the end token, as little-endian unsigned 32-bit integers.
    """
    shards_uri = to_qualified_uri(spark, f"{folder}/shards")

    def read_partition(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{shards_uri}/{shard['file']}", shard["first_token"]
                )

    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    return map_batches(
        repartition_for_compute(manifest_df, "file"), read_partition, _DOCUMENT_SCHEMA
    )


class TokenSequences:
    """Random-access reader for the sequences in a folder, for data loaders outside Spark.

    ``folder`` is an absolute path or a URI.
    """

    def __init__(self, folder: str):
        self._folder = folder
        self._shards = pq.read_table(f"{folder}/manifest").sort_by("shard").to_pylist()
        self._opened: dict[str, tuple[pa.RecordBatchFileReader, int]] = {}
        self._length = sum(shard["n_sequences"] for shard in self._shards)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> TokenSequence:
        if not 0 <= number < len(self):
            raise IndexError(number)
        shard_idx = (
            bisect_right(
                self._shards, number, key=lambda shard: shard["first_sequence"]
            )
            - 1
        )
        reader, batch_size = self._open(self._shards[shard_idx]["file"])
        batch_idx, row_idx = divmod(
            number - self._shards[shard_idx]["first_sequence"], batch_size
        )
        ids, *other_fields = (
            column[row_idx].values for column in reader.get_batch(batch_idx).columns
        )
        return TokenSequence(ids.to_numpy(zero_copy_only=True), *other_fields)

    def _open(self, file_name: str) -> tuple[pa.RecordBatchFileReader, int]:
        if file_name not in self._opened:
            reader = pa.ipc.open_file(open_file(f"{self._folder}/shards/{file_name}"))
            self._opened[file_name] = reader, reader.get_batch(0).num_rows
        return self._opened[file_name]


def _rechunk(chunks: Iterable[_TokenChunk], chunk_size: int) -> Iterator[_TokenChunk]:
    """Regroup token ids into chunks of exactly ``chunk_size``. The last chunk may be shorter."""
    remainder = None
    for ids, end_mask, doc_ids in chunks:
        if remainder:
            ids = np.concatenate([remainder.ids, ids])
            end_mask = np.concatenate([remainder.ends, end_mask])
            doc_ids = pa.concat_arrays([remainder.doc_ids, doc_ids])
        while len(ids) >= chunk_size:
            n_docs = np.count_nonzero(end_mask[:chunk_size])
            yield _TokenChunk(ids[:chunk_size], end_mask[:chunk_size], doc_ids[:n_docs])
            ids = ids[chunk_size:]
            end_mask = end_mask[chunk_size:]
            doc_ids = doc_ids[n_docs:]
        remainder = _TokenChunk(ids, end_mask, doc_ids) if len(ids) else None
    if remainder:
        yield remainder


def _to_sequence_batch(chunk: _TokenChunk, seq_len: int) -> pa.RecordBatch:
    """Pad a chunk to a multiple of ``seq_len`` and convert it to a record batch of sequences."""
    arrays = {
        "input_ids": chunk.ids,
        "attention_mask": np.ones_like(chunk.ends),
        "end_mask": chunk.ends,
    }
    arrays = {
        name: np.pad(values, (0, -len(values) % seq_len))
        for name, values in arrays.items()
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(pa.array(values), seq_len)
        for name, values in arrays.items()
    }
    doc_offsets = np.searchsorted(
        np.flatnonzero(chunk.ends), np.arange(0, len(chunk.ids) + seq_len, seq_len)
    )
    doc_ids = pa.ListArray.from_arrays(pa.array(doc_offsets, pa.int32()), chunk.doc_ids)
    return pa.record_batch(columns | {"doc_ids": doc_ids})


def _write_shard(
    shards_uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    """Write this task's shard and return its manifest row."""
    shard_id = TaskContext.get().partitionId()
    file_name, stream = create_file(shards_uri, f"{shard_id:06d}", ".arrow")
    n_docs = n_tokens = n_sequences = 0
    with stream, pa.ipc.new_file(stream, schema) as writer:
        for batch in batches:
            writer.write_batch(batch)
            n_docs += len(batch["doc_ids"].flatten())
            n_tokens += batch["attention_mask"].flatten().true_count
            n_sequences += batch.num_rows
    counts = {"n_docs": [n_docs], "n_tokens": [n_tokens], "n_sequences": [n_sequences]}
    return pa.record_batch(
        {"shard": pa.array([shard_id], pa.int32()), "file": [file_name]} | counts
    )


def _read_shard(uri: str, token_offset: int) -> Iterator[pa.RecordBatch]:
    remainder = np.zeros(0, TOKEN_ID_DTYPE)
    with open_file(uri) as source:
        reader = pa.ipc.open_file(source)
        for batch in map(reader.get_batch, range(reader.num_record_batches)):
            end_mask = batch["end_mask"].flatten().to_numpy(zero_copy_only=False)
            offsets = np.concatenate(
                [[0], len(remainder) + np.flatnonzero(end_mask) + 1]
            )
            ids = np.concatenate([remainder, batch["input_ids"].flatten().to_numpy()])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": unflatten_bytes(
                        ids, offsets * TOKEN_ID_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )
            token_offset, remainder = token_offset + offsets[-1], ids[offsets[-1] :]
