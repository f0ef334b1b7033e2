"""Write pages as WARC files and read them back, recovering records from corrupt archives."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.tasks import create_file, map_rows, open_file, sanitize_text
from siteledger.llm.warc_records import (
    BLANK_LINE,
    Gap,
    serialize_record,
    recover_records,
)
from siteledger.plans.joins import (
    broadcast_if_small,
    salted_join,
    repartition_for_compute,
)
from siteledger.plans.scratch import materialize
from siteledger.sources.files import to_qualified_uri

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))

_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"
_SCAN_SCHEMA = (
    "file string, offset bigint, length bigint, problem string, headers map<string, string>,"
    " http_head string, payload binary"
)

#: Longer gaps are split across multiple rows.
_MAX_GAP_ROW_BYTES = 4 << 20

#: Maximum size of a value in a Spark row, and therefore of any page that can be written.
_MAX_VALUE_BYTES = 2**31 - 1


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 4,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page to ``output_dir/archives`` and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the rest become revisit records that refer to it.
    Deduplication shuffles only ids and digests. Ids are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` headers. Each record is a separate gzip member, or uncompressed if
    ``gzip_level`` is None. Files roll over once they reach ``file_bytes``.

    Only files listed in ``output_dir/manifest`` are committed, so orphan files from failed attempts
    are harmless. The write fails if the manifest already exists.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and URL characters not
    allowed in a header are percent-encoded. A null id is omitted from the headers and never counts
    as the smallest. Duplicate rows produce identical records. Each page is a single record that
    `scan_archives` can read back, regardless of size. Empty input produces no archive files. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    archives_uri = to_qualified_uri(spark, f"{output_dir}/archives")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"),
        F.make_valid_utf8(url_col).alias("url"),
        sanitize_text(html_col).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))

    dedup_candidates = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    canonical_ids = dedup_candidates.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")
    )
    join_key = F.struct("page_id", "digest").alias("capture")
    revisits = (
        salted_join(
            dedup_candidates, canonical_ids.where(F.col("n") > 1), "digest", "page_id"
        )
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select(join_key, "refers_to")
        .distinct()
    )

    def write_partition(rows: Iterable[dict]) -> Iterator[tuple]:
        records = (
            serialize_record(*_build_page_record(page, warc_date), gzip_level)
            for page in rows
        )
        suffix = ".warc" if gzip_level is None else ".warc.gz"
        return _write_files(records, archives_uri, suffix, file_bytes)

    captures_with_refs = captures.select("*", join_key).join(
        broadcast_if_small(revisits), "capture", "left"
    )
    map_rows(
        captures_with_refs.drop("capture"), write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{output_dir}/manifest")
    return read_archive_manifest(spark, output_dir)


def read_archive_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the manifest written by `write_archives`, adding each file's full ``path``."""
    path = F.concat(
        F.lit(to_qualified_uri(spark, f"{base_dir}/archives") + "/"), "file"
    )
    return spark.read.parquet(f"{base_dir}/manifest").withColumn("path", path)


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of every file in a directory or matching a glob, for external archives."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(F.col("_metadata.file_path").alias("path"))


def scan_archives(
    files: DataFrame, max_record_bytes: int = _MAX_VALUE_BYTES
) -> DataFrame:
    """Scan the files in the ``path`` column, returning rows for valid records and corrupt gaps.

    Each row has a ``file``, ``offset`` and ``length``, and together the rows cover every byte.
    Record rows have ``headers`` keyed by lowercase name, a ``payload`` and, for HTTP, an
    ``http_head``. Gap rows have the initial error in ``problem`` and their bytes in ``payload``.

    A record is valid if its version line, header, length and block digest pass validation, along
    with the gzip checksum if it is the only record in its member. In a multi-record member, such as
    a file gzipped as a whole, records are recovered up to any corruption, and many have a
    ``length`` of 0. An archive nested in a corrupt record's payload is parsed as top-level records.

    Each file is streamed by a single task that buffers a few records at a time. Lower
    ``max_record_bytes`` to bound memory use; larger records are then reported as gaps. Null paths
    are skipped and duplicate paths are read once.
    """

    def scan_partition(rows: Iterable[dict]) -> Iterator[tuple]:
        return (entry for row in rows for entry in _scan(row["path"], max_record_bytes))

    return map_rows(
        repartition_for_compute(files.select("path").dropna(), "path").distinct(),
        scan_partition,
        _SCAN_SCHEMA,
    )


def recover_archives(files: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid records and quarantined gaps to a new ``output_dir`` in one pass; return both."""
    status = F.when(F.isnull("problem"), "recovered").otherwise("quarantined")
    scan_df = scan_archives(files).withColumn("status", status)
    scan_df.write.partitionBy("status").parquet(output_dir)
    stored_df = files.sparkSession.read.schema(scan_df.schema).parquet(output_dir)
    return (
        stored_df.where(F.col("status") == "recovered").drop("status", "problem"),
        stored_df.where(F.col("status") == "quarantined").drop(
            "status", "headers", "http_head"
        ),
    )


def _build_page_record(page: dict, warc_date: str) -> tuple[dict[str, str], bytes]:
    """Build a page's WARC headers and content block. A revisit block has only the HTTP headers."""
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _VISIBLE_ASCII),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = str(page["page_id"])
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
        headers["Refers-To-Page-ID"] = str(page["refers_to"])
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}"
    )
    return headers, http_head.encode() + BLANK_LINE + (
        b"" if is_revisit else page["payload"]
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _write_files(
    records: Iterator[bytes], output_uri: str, suffix: str, file_bytes: int
) -> Iterator[tuple]:
    for first_record in records:
        filename, stream = create_file(
            output_uri, f"{TaskContext.get().partitionId():06d}", suffix
        )
        n_records = n_bytes = 0
        with stream:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                if n_bytes >= file_bytes:
                    break
        yield filename, n_records, n_bytes


def _scan(path: str, max_record_bytes: int) -> Iterable[tuple]:
    with open_file(path) as source:
        for entry in recover_records(source, max_record_bytes):
            if isinstance(entry, Gap):
                for offset, length, chunk in _iter_gap_chunks(source, entry):
                    yield path, offset, length, entry.problem, None, None, chunk
                continue
            http_head, payload = None, entry.block
            if entry.headers.get("content-type", "").startswith("application/http"):
                header_bytes, _, payload = entry.block.partition(BLANK_LINE)
                http_head = header_bytes.decode("latin-1")
            yield path, entry.offset, entry.length, None, entry.headers, http_head, payload


def _iter_gap_chunks(
    source: pa.NativeFile, gap: Gap
) -> Iterator[tuple[int, int, bytes]]:
    if gap.content is not None:
        yield gap.offset, gap.length, gap.content
        return
    stop = gap.offset + gap.length
    for offset in range(gap.offset, stop, _MAX_GAP_ROW_BYTES):
        length = min(_MAX_GAP_ROW_BYTES, stop - offset)
        yield offset, length, source.read_at(length, offset)
