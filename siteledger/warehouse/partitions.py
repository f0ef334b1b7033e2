"""Fact view storage, exposed as session catalog tables with partition-level overwrites.

Data files are immutable. A write puts whole partitions into a new `StoredTable` commit and updates
the catalog's partition locations once the commit completes. An interrupted write therefore has no
effect, and any session can recover the current partition locations from the folder.
"""

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.model import BOOLEAN, DATE, FACT_SCHEMA, INT, schema
from siteledger.operators.facts import reorder_for_compression
from siteledger.plans.packing import packed, unpack_rows
from siteledger.session import session_setting
from siteledger.sources import files
from siteledger.sources.store import Commit, StoredTable
from siteledger.warehouse.layout import PARTITION_COLUMNS, Layout

#: ``delivery`` is the number of the delivery that loaded the row.
STORED_SCHEMA = schema(
    FACT_SCHEMA, delivery=INT, is_work=BOOLEAN, period=DATE, shard=INT
)

_LAYOUT_FILE = "_layout.json"
_VACATED_FILE = "_vacated"
_VIEW_FOLDERS = ("is_work=true", "is_work=false")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

#: Table property that records the last commit published to the catalog.
_PUBLISHED_COMMIT_PROPERTY = "siteledger.commit"

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

#: Write tasks sort unpacked rows, which are roughly this many times their packed size.
_UNPACKED_SIZE_FACTOR = 4


class FactPartitions:
    """Exposes the rows in ``folder`` as two external tables.

    ``bucketed_table`` holds the regular sites, bucketed by site and sorted by site and date.
    ``large_table`` holds the large sites. It is declared without bucketing, so any number of tasks
    can read one site in parallel.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._commits = StoredTable(
            spark, files.to_absolute_path(spark, folder), STORED_SCHEMA
        )
        digest = hashlib.sha256(self._commits.folder.encode()).hexdigest()[:16]
        self.bucketed_table = f"spark_catalog.default.site_facts_{digest}"
        self.large_table = f"spark_catalog.default.large_site_facts_{digest}"

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return self._commits.next_number() > 0

    def layout(self) -> Layout:
        """Read the current layout from the latest commit."""
        layout_path = f"{self._live()[-1].path}/{_LAYOUT_FILE}"
        return Layout.from_json(files.read_bytes(self.spark, layout_path))

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Sync the catalog with storage and return the bucketed and large-site tables."""
        self._show_commits()
        return self.spark.table(self.bucketed_table), self.spark.table(self.large_table)

    def write(
        self, df: DataFrame, layout: Layout, full: bool, vacated: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, or all partitions if ``full`` is set.

        Partitions whose `partition_path` is in ``vacated`` are overwritten even if they get no rows.
        Replaced partitions are deleted only if this run wrote them. See `superseded` for the rest.
        """
        previous_commits = self._commits.commits()
        attempt_path = self._commits.new_attempt(full)
        files.write_bytes(
            self.spark, f"{attempt_path}/{_LAYOUT_FILE}", layout.to_json()
        )
        for partition in vacated:
            files.write_bytes(
                self.spark, f"{attempt_path}/{partition}/{_VACATED_FILE}", b""
            )
        # Bucketed writes require a table, so register the new folder as a temporary staging table.
        staging_table = f"spark_catalog.default.site_facts_{uuid.uuid4().hex}"
        self._create(staging_table, attempt_path, layout.buckets)
        try:
            bucketed_df = df.withColumn("_bucket", layout.bucket_of(F.col("object_id")))
            with session_setting(
                self.spark, _ADVISORY_PARTITION_SIZE_KEY, self._line_bytes_per_task()
            ):
                _gathered(bucketed_df).select(*STORED_SCHEMA.names).write.insertInto(
                    staging_table
                )
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")
        self._show_commits()
        replaced_paths = _VIEW_FOLDERS if full else self._owners(self._live()[-1:])
        for commit, subfolder in product(previous_commits, replaced_paths):
            files.remove_owned_subfolder(self.spark, commit.path, subfolder)

    def superseded(self) -> list[str]:
        """List the superseded folders from earlier runs, which a retention policy may delete."""
        live_commits = self._live()
        commit_paths = self._owners(live_commits)
        replaced_paths = [
            f"{commit.path}/{partition}"
            for commit in live_commits
            for partition in self._owners([commit])
            if commit_paths[partition] != commit.path
        ]
        return self._commits.superseded() + replaced_paths

    def _line_bytes_per_task(self) -> int:
        parse_bytes = (
            self.spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        return max(
            parse_bytes(self.spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY))
            // _UNPACKED_SIZE_FACTOR,
            1,
        )

    def _live(self) -> list[Commit]:
        if not (live_commits := self._commits.commits()):
            raise FileNotFoundError(f"No views are stored in {self._commits.folder}")
        return live_commits

    def _owners(self, commits: list[Commit]) -> dict[str, str]:
        """Map each partition's relative path to the path of the latest commit that contains it."""
        pattern = "/".join(f"{column}=*" for column in PARTITION_COLUMNS)
        return {
            partition: commit.path
            for commit in commits
            for partition in files.glob_paths(self.spark, commit.path, pattern)
        }

    def _show_commits(self) -> None:
        """Register the partitions of any unpublished commits in the catalog."""
        commits, published_id = self._live(), None
        if self.spark.catalog.tableExists(self.bucketed_table):
            properties = self.spark.sql(
                f"SHOW TBLPROPERTIES {self.bucketed_table}"
            ).collect()
            published_id = dict(properties).get(_PUBLISHED_COMMIT_PROPERTY)
        commit_ids = [commit.path.rpartition("-")[2] for commit in commits]
        if published_id in commit_ids:
            commits = commits[commit_ids.index(published_id) + 1 :]
        else:
            self._create(self.bucketed_table, commits[0].path, self.layout().buckets)
            self._create(self.large_table, commits[0].path, None)
        if commits:
            commit_paths = self._owners(commits)
            large_site_paths = {
                partition: path
                for partition, path in commit_paths.items()
                if "shard=-" in partition
            }
            self._point(self.large_table, large_site_paths)
            self._point(
                self.bucketed_table,
                dict(commit_paths.items() - large_site_paths.items()),
            )
            self.spark.sql(
                f"ALTER TABLE {self.bucketed_table} SET TBLPROPERTIES ('{_PUBLISHED_COMMIT_PROPERTY}' = '{commit_ids[-1]}')"
            )

    def _create(self, table: str, location: str, buckets: int | None) -> None:
        """Recreate an external table with no registered partitions. Dropping it deletes no files."""
        bucket_clause = f"CLUSTERED BY (object_id) SORTED BY (object_id, date) INTO {buckets} BUCKETS"
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"""
            CREATE TABLE {table} ({STORED_SCHEMA.toDDL()}) USING parquet
            OPTIONS (
                'mapreduce.fileoutputcommitter.marksuccessfuljobs' = 'true', 'compression' = 'zstd'
            )
            PARTITIONED BY ({", ".join(PARTITION_COLUMNS)}) {bucket_clause if buckets else ""}
            LOCATION {_quote_sql_string(location)}""")

    def _point(self, table: str, commit_paths: Mapping[str, str]) -> None:
        if not commit_paths:
            return
        partition_clauses = (
            f"{_to_partition_spec(name)} LOCATION {_quote_sql_string(f'{commit_paths[name]}/{name}')}"
            for name in commit_paths
        )
        self.spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(_to_partition_spec, commit_paths))}"
        )
        self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_clauses)}")


def partition_path() -> Column:
    """Return the partition path of a stored row, relative to its commit."""

    def build_segment(column: str) -> Column:
        value = F.coalesce(F.col(column).cast("string"), F.lit(_HIVE_DEFAULT_PARTITION))
        return F.concat(F.lit(f"{column}="), value)

    return F.concat_ws("/", *map(build_segment, PARTITION_COLUMNS))


def _gathered(df: DataFrame) -> DataFrame:
    """Co-locate each output file's rows in one shuffle, packing them before and unpacking after."""
    value_columns = ["date", "fraction"]
    return unpack_rows(
        packed(reorder_for_compression(df), value_columns).hint(
            "rebalance", *PARTITION_COLUMNS, "_bucket"
        ),
        value_columns,
    )


def _to_partition_spec(partition: str) -> str:
    """Convert a relative partition path to a SQL partition spec."""
    pairs = (segment.split("=") for segment in partition.split("/"))
    assignments = (
        f"{name} = {'NULL' if v == _HIVE_DEFAULT_PARTITION else _quote_sql_string(v)}"
        for name, v in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
