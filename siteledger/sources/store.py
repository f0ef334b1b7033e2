"""Crash-safe output tables, stored as plain folders of Spark output.

Each write goes to a new versioned subfolder and is committed by Spark's ``_SUCCESS`` marker.
Readers therefore always see a consistent snapshot, and a job can read the table it is writing.
Nothing is deleted: `StoredTable.superseded` lists the subfolders that a retention policy may
remove. Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteledger.model import BIGINT, schema
from siteledger.plans.joins import splittable_join
from siteledger.sources.files import (
    list_child_names,
    exists,
    make_folder,
    get_size_bytes,
)
from siteledger.sources.tables import create_local_dataframe

_COMMIT_FOLDER_PATTERN = re.compile(r"commit=(\d+)")
_ATTEMPT_FOLDER_PATTERN = re.compile(r"attempt=(full|part|from(\d+))-\w+")
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Commit(NamedTuple):
    """A completed write that covers versions ``first`` through ``number``."""

    number: int
    first: int
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A table in ``folder`` that supports atomic overwrites and appends.

    If ``compact_after`` is set, a table with that many active commits is compacted before the
    next append to keep reads cheap.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    compact_after: int | None = None

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Overwrite the table with ``df``. See `append` for ``version``."""
        return self._commit(df, version, full=True)

    def append(self, df: DataFrame, version: int | None = None) -> bool:
        """Append ``df`` to the table.

        Passing an increasing ``version``, such as a streaming batch ID, makes writes idempotent:
        if the table has already reached that version, the write is skipped and the call returns
        False.
        """
        return self._commit(df, version, full=False)

    def compact(self) -> None:
        """Merge two or more of the most recent commits under the latest version.

        An older commit is skipped until the later ones add up to its size. Each row is therefore
        rewritten a logarithmic number of times, and small batches do not trigger a full rewrite.
        """
        commits = self.commits()
        sizes = [get_size_bytes(self.spark, commit.path) for commit in commits]
        while len(commits) > 2 and sizes[0] > sum(sizes[1:]):
            commits, sizes = commits[1:], sizes[1:]
        if len(commits) > 1:
            self._write(
                self._merged(commits), commits[-1].number, f"from{commits[0].first}"
            )

    def read(self) -> DataFrame:
        """Return the current snapshot, unaffected by later writes. Empty before the first write."""
        return self._merged(self.commits())

    def read_writes(self) -> DataFrame:
        """Return the rows of all active commits as written, without merging them."""
        return self._scan(self.commits()).drop("commit")

    def read_last_write(self) -> DataFrame:
        """Return only the rows of the latest write or compaction."""
        return self._scan(self.commits()[-1:]).drop("commit")

    def next_number(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return next(
            (version + 1 for version in self._numbers() if self._finished(version)), 0
        )

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first. External tools can read their paths directly."""
        active_commits = []
        for version in self._numbers():
            if not active_commits or version < active_commits[-1].first:
                active_commits += self._finished(version)[:1]
        return active_commits[::-1]

    def superseded(self) -> list[str]:
        """Return the paths of commits replaced by a later overwrite or compaction."""
        active_commits = self.commits()
        all_commits = (
            commit for version in self._numbers() for commit in self._finished(version)
        )
        return [commit.path for commit in all_commits if commit not in active_commits]

    def new_attempt(self, full: bool) -> str:
        """Create the output folder for the next commit, for callers that use a custom writer."""
        return self._attempt(self.next_number(), "full" if full else "part")

    def _attempt(self, version: int, commit_type: str) -> str:
        return make_folder(
            self.spark, f"{self.folder}/commit={version}", f"attempt={commit_type}"
        )

    def _numbers(self) -> list[int]:
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch, list_child_names(self.spark, self.folder)
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _finished(self, version: int) -> list[Commit]:
        """Return the commits at ``version``. A compaction sorts before the write it supersedes."""
        parent = f"{self.folder}/commit={version}"
        first_version_by_type = {"full": 0, "part": version}
        return sorted(
            Commit(
                version,
                int(match[2] or first_version_by_type[match[1]]),
                f"{parent}/{match[0]}",
            )
            for match in map(
                _ATTEMPT_FOLDER_PATTERN.fullmatch, list_child_names(self.spark, parent)
            )
            if match and exists(self.spark, f"{parent}/{match[0]}/_SUCCESS")
        )

    def _commit(self, df: DataFrame, version: int | None, full: bool) -> bool:
        next_version = self.next_number()
        version = next_version if version is None else version
        if version < next_version:
            return False
        if (
            not full
            and self.compact_after
            and len(self.commits()) >= self.compact_after
        ):
            self.compact()
        self._write(df, version, "full" if full else "part")
        return True

    def _write(self, df: DataFrame, version: int, commit_type: str) -> None:
        writer = df.select(*self.schema.names).write.format(self.file_format)
        writer.options(**self.options).option(_SUCCESS_MARKER_KEY, "true").save(
            self._attempt(version, commit_type),
            mode="append",
            partitionBy=list(self.partition_by) or None,
        )

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits).drop("commit")

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        read_schema = schema(self.schema, commit=BIGINT)
        if not commits:
            return create_local_dataframe(self.spark, [], read_schema)
        reader = self.spark.read.format(self.file_format).schema(read_schema)
        df = reader.options(**self.options, basePath=self.folder).load(
            [c.path for c in commits]
        )
        return df.select(*read_schema.names)


def _latest_value(column: str) -> Column:
    return F.max_by(column, "commit")


@dataclass(frozen=True, kw_only=True)
class KeyedTable(StoredTable):
    """A merge-on-read table in which new rows replace all older rows with the same ``key``.

    An upsert writes only the incoming rows, and the current rows are resolved at read time.
    ``unique`` declares that no write contains duplicate keys, which allows a cheaper read. Such a
    table can set ``combine`` to merge a key's values with another associative aggregate, e.g. sum.
    """

    key: Sequence[str]
    unique: bool = True
    combine: Callable[[str], Column] = _latest_value
    compact_after: int | None = 32

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert ``df``, replacing any stored rows with matching keys.

        Null key values are supported only in ``unique`` tables.
        """
        return self.append(df, version)

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        df = self._scan(commits)
        return self._current(df, commits[0]) if len(commits) > 1 else df.drop("commit")

    def _current(self, df: DataFrame, oldest_commit: Commit) -> DataFrame:
        if self.unique:
            value_columns = [name for name in self.schema.names if name not in self.key]
            agg_exprs = [self.combine(name).alias(name) for name in value_columns]
            return df.groupBy(*self.key).agg(*agg_exprs).select(*self.schema.names)
        latest_versions_df = (
            df.where(F.col("commit") > oldest_commit.number)
            .groupBy(*self.key)
            .agg(F.max("commit").alias("_latest"))
        )
        return (
            splittable_join(df, latest_versions_df, self.key, "left")
            .where(F.col("_latest").isNull() | (F.col("commit") == F.col("_latest")))
            .select(*self.schema.names)
        )
