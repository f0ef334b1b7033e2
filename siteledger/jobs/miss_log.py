"""Log of pulls that have no match in the site history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.model import BIGINT, STRING_ARRAY, STRING, schema
from siteledger.sources.store import StoredTable

#: Log message template. Work names are included verbatim so that they are searchable.
_LINE_FORMAT = "pull not found [%s]"

_ENTRY_SCHEMA = schema(
    pull_id=BIGINT, name_level=STRING, works=STRING_ARRAY, log_line=STRING
)


def open_miss_log(spark: SparkSession, path: str) -> StoredTable:
    """Open the log at ``path``, stored as UTF-8 JSON Lines with one subfolder per run."""
    return StoredTable(
        spark, path, _ENTRY_SCHEMA, file_format="json", options={"encoding": "UTF-8"}
    )


def log_misses(misses: DataFrame, path: str) -> DataFrame:
    """Append unmatched pulls to the log and return the entries written by this run."""
    log = open_miss_log(misses.sparkSession, path)
    line = F.format_string(_LINE_FORMAT, F.array_join("works", "; ", "null"))
    log.append(misses.withColumn("log_line", line))
    return log.read_last_write()
