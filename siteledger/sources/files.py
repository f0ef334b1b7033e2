"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import os
import re
import uuid

from pyspark.sql import SparkSession

_FILE_URI_PATTERN = re.compile(r"file:(?://)?(/[^/].*)", re.DOTALL)
_CHECKSUM_FILE_PATTERN = re.compile(r"\..*\.crc")

_made_in_this_run: set[str] = set()


def make_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent``."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    _made_in_this_run.add(folder)
    return folder


def remove_owned_subfolder(spark: SparkSession, folder: str, part: str) -> None:
    """Delete the subfolder ``part``, but only if `make_folder` created ``folder`` in this run."""
    if folder in _made_in_this_run:
        file_system, path = _resolve(spark, f"{folder}/{part}")
        file_system.delete(path, True)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = make_folder(spark, parent, prefix)
    file_system, path = _resolve(spark, folder)
    file_system.deleteOnExit(path)
    return folder


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` immediately, but only if `make_temporary_folder` created it."""
    file_system, path = _resolve(spark, folder)
    if file_system.cancelDeleteOnExit(path):
        file_system.delete(path, True)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    if (local_path := to_local_path(folder)) and os.path.isdir(local_path):
        return [
            name
            for name in os.listdir(local_path)
            if not _CHECKSUM_FILE_PATTERN.fullmatch(name)
        ]
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, path = _resolve(spark, f"{escaped_folder}/{pattern}")
    matched_paths = (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )
    return [
        "/".join(name.split("/")[-1 - pattern.count("/") :]) for name in matched_paths
    ]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with its scheme, for Spark readers and SQL."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def to_local_path(location: str) -> str | None:
    """Return the local path of a ``file:`` URI, for access without a JVM call, or else None."""
    match = _FILE_URI_PATTERN.fullmatch(location)
    return match and match[1]


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, portable across processes and libraries."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    src_path = to_local_path(source)
    dst_path = to_local_path(target)
    # Single files go through Hadoop so that their checksum files are moved too.
    if (
        src_path
        and dst_path
        and os.path.isdir(src_path)
        and not os.path.lexists(dst_path)
    ):
        os.makedirs(os.path.dirname(dst_path), exist_ok=True)
        os.rename(src_path, dst_path)
        return
    (file_system, src_path), (_, dst_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    file_system.mkdirs(dst_path.getParent())
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"Cannot move {source} to {target}")


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
