"""Ingestion of fact rows that a service delivers as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from siteledger.model import STRING, TAGGED_FACT_SCHEMA, schema
from siteledger.plans.joins import broadcast_if_small
from siteledger.session import session_setting
from siteledger.sources.store import StoredTable

LOADED = "loaded"
QUARANTINED = "quarantined"

_ENVELOPE_SCHEMA = schema(records=ArrayType(TAGGED_FACT_SCHEMA), _malformed=STRING)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
    "dateFormat": "yyyy-MM-dd",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

#: Spark sorts each task's rows by status unless it allows more concurrent writers than statuses.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 3


class ReplyStore:
    """Stores typed fact rows and quarantined invalid lines in ``folder``.

    Both are partitions of one table, so a load parses each line once and commits atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table_schema = schema(
            TAGGED_FACT_SCHEMA, line=STRING, file=STRING, status=STRING
        )
        self._table = StoredTable(
            spark,
            folder,
            table_schema,
            partition_by=["status"],
            options={"compression": "zstd"},
        )

    def load(self, path: str) -> None:
        """Append the records from files in ``path`` that have not been loaded yet.

        Files are tracked by path, so each delivery needs a new file name. Blank lines are skipped.
        A line is quarantined verbatim, with no parsed values, if it is not exactly one JSON
        object, has a value of the wrong type, or is missing ``object_id`` or ``is_work``.
        """
        raw_df = self._table.spark.read.text(path).where(F.col("value").rlike(r"\S"))
        raw_df = raw_df.select("value", F.col("_metadata.file_path").alias("file"))
        loaded_files_df = broadcast_if_small(
            self._table.read().select("file").distinct()
        )
        new_lines_df = raw_df.join(loaded_files_df, "file", "left_anti")
        # Spark's JSON parser ignores trailing text after a complete document. Wrapping the line
        # in an envelope turns trailing text into a parse error.
        envelope = F.concat(F.lit('{"records":['), "value", F.lit("]}"))
        parsed_df = new_lines_df.withColumn(
            "reply", F.from_json(envelope, _ENVELOPE_SCHEMA, _JSON_OPTIONS)
        )
        record = F.get("reply.records", 0)
        is_valid = (
            F.col("reply._malformed").isNull()
            & F.array_size("reply.records").eqNullSafe(1)
            & record["object_id"].isNotNull()
            & record["is_work"].isNotNull()
        )
        output_df = parsed_df.select(
            *[
                F.when(is_valid, record[name]).alias(name)
                for name in TAGGED_FACT_SCHEMA.names
            ],
            F.when(~is_valid, F.col("value")).alias("line"),
            "file",
            F.when(is_valid, LOADED).otherwise(QUARANTINED).alias("status"),
        )
        with session_setting(self._table.spark, _OPEN_FILES_SETTING, _OPEN_FILES):
            self._table.append(output_df)

    def facts(self) -> DataFrame:
        """Return the loaded rows with the fact view columns and ``is_work``."""
        return self._with_status(LOADED).select(*TAGGED_FACT_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Return the raw ``line`` of each quarantined record."""
        return self._with_status(QUARANTINED).select("line")

    def summary(self) -> DataFrame:
        """Return control totals per view and site, plus one row counting quarantined records."""
        loaded_totals_df = (
            self.facts()
            .groupBy(F.lit(LOADED).alias("status"), "is_work", "object_id")
            .agg(
                F.count("*").alias("n_records"),
                F.count("date").alias("n_dated"),
                F.sum(F.coalesce(F.length("name"), F.lit(0))).alias("name_chars"),
                F.sum("fraction").alias("total"),
            )
        )
        quarantine_count_df = self.quarantine().agg(
            F.lit(QUARANTINED).alias("status"), F.count("*").alias("n_records")
        )
        return loaded_totals_df.unionByName(
            quarantine_count_df, allowMissingColumns=True
        )

    def _with_status(self, status: str) -> DataFrame:
        return self._table.read().where(F.col("status") == status)
