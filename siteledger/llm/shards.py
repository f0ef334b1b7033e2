"""Block nested-loop scan of materialized queries against all candidates, replicating neither.

Each task splits its candidates into shards of bounded size and prepares every shard once. It then
streams query blocks from shared storage and searches the shard with each. Candidates are therefore
shuffled once regardless of the number of queries, and nothing is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from siteledger.llm.tasks import map_batches, open_file
from siteledger.plans.scratch import materialize

#: Prepares a shard and returns a function that runs a block of queries against it.
Searcher = Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]]

_TASKS_PER_CORE = 16


def scan_shards(
    queries: DataFrame,
    candidates: DataFrame,
    n_candidates: int,
    searcher: Searcher,
    schema: str,
    shard_rows: int = 4096,
    block_rows: int = 128,
) -> DataFrame:
    """Run every query block against every shard and return the results with ``schema``."""
    if min(shard_rows, block_rows) < 1:
        raise ValueError("shard_rows and block_rows must be positive")
    query_files = materialize(queries.hint("rebalance")).inputFiles()

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_rows(shard_rows, batches):
            yield from map(searcher(shard), _read_blocks(query_files, block_rows))

    max_tasks = (
        _TASKS_PER_CORE * candidates.sparkSession.sparkContext.defaultParallelism
    )
    n_tasks = min(math.ceil(n_candidates / shard_rows), max_tasks) or 1
    return map_batches(candidates.repartition(n_tasks), scan_partition, schema)


def rebatch_rows(n_rows: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows; only the last may have fewer."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        n_full = len(table) - len(table) % n_rows
        yield from (table.slice(start, n_rows) for start in range(0, n_full, n_rows))
        remainder = table.slice(n_full).to_batches()
    if any(map(len, remainder)):
        yield pa.Table.from_batches(remainder)


def _read_blocks(files: Iterable[str], block_rows: int) -> Iterator[pa.RecordBatch]:
    for uri in files:
        with open_file(uri) as source:
            yield from pq.ParquetFile(source).iter_batches(
                block_rows, use_threads=False
            )
