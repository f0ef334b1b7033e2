"""Shared streaming infrastructure: file source, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteledger.model import TABLE_SCHEMAS

#: Hash bucket count for tables that micro-batches look up. Must not change once data is stored.
SITE_BUCKETS = 32


def read_file_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def site_bucket() -> Column:
    """Return the ``bucket`` partition column, derived from a hash of the site ID."""
    return F.pmod(F.hash("object_id"), F.lit(SITE_BUCKETS)).alias("bucket")


def prune_to_batch_buckets(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter a stored table to the batch's site buckets so other partitions are not scanned."""
    batch_buckets = [
        bucket for (bucket,) in batch_df.select(site_bucket()).distinct().collect()
    ]
    return stored_df.where(F.col("bucket").isin(batch_buckets))


def repartition_by_site_bucket(df: DataFrame) -> DataFrame:
    """Add the ``bucket`` column and rebalance on it to avoid writing many small files."""
    return df.select("*", site_bucket()).hint("rebalance", "bucket")


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output tables in ``folder``.

    Each write is versioned by its batch ID, so a batch replayed after a restart is not written
    twice. With an ``interval`` such as "5 minutes", the job runs until stopped. Without one, it
    processes the available data and exits, which suits scheduled runs.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def _start(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], bool],
    ) -> StreamingQuery:
        """Start the query. ``write_batch`` must return False if a batch was already written."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not write_batch(batch_df, batch_id):
                # Force evaluation: Spark commits a batch's state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
