"""Tests for WARC round trips and record recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteledger.llm.queries import warc_round_trip
from siteledger.llm.warc import (
    find_archives,
    recover_archives,
    scan_archives,
    write_archives,
)
from siteledger.llm.warc_records import Gap, Record, serialize_record, recover_records
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import table

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    b"first",
    b"",
    b"\x1f\x8b\x08 and WARC/1.1\r\nin a payload\r\n\r\n",
    b"x" * 9000,
    b"last",
]


def make_records(level):
    return [
        serialize_record({"WARC-Type": "resource"}, block, level) for block in BLOCKS
    ]


def read(content, limit=1 << 20):
    return list(recover_records(pa.BufferReader(content), limit))


def summary(content, limit=1 << 20):
    return [
        x.block if isinstance(x, Record) else x.problem for x in read(content, limit)
    ]


def assert_contiguous_coverage(entries, n_bytes):
    offsets = [*(entry.offset for entry in entries), n_bytes]
    assert offsets == list(accumulate((entry.length for entry in entries), initial=0))


def make_uncompressed_records(blocks):
    return [
        serialize_record({"WARC-Type": "resource"}, block, None) for block in blocks
    ]


@given(
    st.sampled_from([None, 6]),
    st.integers(0, 4),
    st.floats(0, 1),
    st.integers(0, 300),
    st.binary(),
)
def test_corrupt_record_does_not_affect_others(
    level, index, fraction, n_removed, inserted
):
    records = make_records(level)
    offset = int(fraction * len(records[index]))
    records[index] = (
        records[index][:offset] + inserted + records[index][offset + n_removed :]
    )
    entries = read(b"".join(records))
    recovered = [entry.block for entry in entries if isinstance(entry, Record)]
    assert recovered in (BLOCKS, BLOCKS[:index] + BLOCKS[index + 1 :])
    assert_contiguous_coverage(entries, sum(map(len, records)))


@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Type:", b"WARC-Type", "malformed header"),
        (b"Length: 5", b"Length: -5", "malformed length"),
        (b"Length: 5", b"Length: 999999999999", "wrong length"),
        (b"first", b"frist", "wrong digest"),
    ],
)
def test_gap_reports_validation_error(old, new, problem):
    first, *others = make_records(None)
    corrupted = first.replace(old, new)
    assert read(b"".join([corrupted, *others]))[0] == Gap(0, len(corrupted), problem)


def test_handles_third_party_oversized_and_truncated_members():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    third_party = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n  b\r\nContent-Length: 2\r\n"
    )
    third_party += b"WARC-Block-Digest: sha1:" + digest + b"\r\n\r\nhi\r\n\r\n"
    assert read(third_party)[0].headers["note"] == "a b"
    assert summary(gzip.compress(third_party * 2) + third_party) == [b"hi"] * 3
    assert summary(b"".join(make_records(6)), 1000) == [
        *BLOCKS[:3],
        "record too large",
        b"last",
    ]
    assert summary(b"".join(make_records(6))[:-3]) == [*BLOCKS, "truncated gzip member"]
    assert summary(b"".join(make_records(6))[:-30]) == [
        *BLOCKS[:4],
        "truncated gzip member",
    ]
    assert summary(b"") == []


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_records_before_corruption_in_single_member_gzip(level):
    blocks = [f"page {number}".encode() for number in range(1000)]
    member = gzip.compress(b"".join(make_uncompressed_records(blocks)), level)
    assert summary(member) == blocks
    assert summary(member[:-4]) == [*blocks, "truncated gzip member"]
    assert summary(member[:-6] + member) == [*blocks, "corrupt gzip member", *blocks]
    *recovered, record_error, member_error = summary(member[: len(member) // 2])
    assert recovered == blocks[: len(recovered)] and len(recovered) > 490
    assert (record_error, member_error) == ("malformed header", "truncated gzip member")
    for content in (member, member[:-4], member[:-6] + member):
        assert_contiguous_coverage(read(content), len(content))


def test_reading_resumes_at_next_version_line_within_member():
    records = make_uncompressed_records([b"one", b"two", b"x" * 6_000_000, b"four"])
    records[1] = records[1].replace(b"Length: 3", b"Length: 5000000")
    content = gzip.compress(b"junk" + b"".join(records))
    assert summary(content, 1 << 30) == [
        *("no version line", b"one", "wrong length", b"x" * 6_000_000, b"four")
    ]
    gaps = [entry.content for entry in read(content, 1 << 30) if isinstance(entry, Gap)]
    assert gaps == [b"junk", records[1]]


def test_streams_large_member_with_bounded_memory():
    (record,) = make_uncompressed_records([bytes(range(256)) * 4096])
    source = pa.BufferReader(gzip.compress(record * 260, 1))
    tracemalloc.start()
    entry_types = [type(entry) for entry in recover_records(source, 2**31 - 1)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert entry_types == [Record] * 260 and peak < 30 << 20


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    boundary = "é" * 50
    small = "x" * 99
    large = "WARC/1.1\r\n\r\n<p>" * 400_000
    htmls = {
        7: boundary,
        3: boundary,
        9: boundary,
        None: boundary,
        4: small,
        5: small,
        1: None,
        2: "",
        6: large,
    }
    urls = dict.fromkeys(htmls, "http://a.test/ü\r\n") | {4: None}
    rows = [(page_id, urls[page_id], html) for page_id, html in htmls.items()]
    rows.append(rows[0])
    pages = table(spark, rows, PAGES_SCHEMA).withColumns(
        {"digest": F.lit(1), "refers_to": F.lit(2)}
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha256(payload).hexdigest(),
        )
        + (("revisit", 3) if page_id in (7, 9, None) else ("response", None))
        for page_id, _, html in rows
    ]
    result = warc_round_trip(spark, str(tmp_path))
    assert dict(result.dtypes)["payload_bytes"] == "bigint"
    assert_same_rows(collect_rows(result), expected)


def test_gaps_are_quarantined_with_raw_bytes(spark, tmp_path):
    rows = [
        (page_id, f"http://a.test/{page_id} x", f"<p>{page_id}</p>")
        for page_id in range(6)
    ]
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    pages = table(spark, rows, PAGES_SCHEMA).coalesce(1)
    files = collect_rows(
        write_archives(
            pages, f"{tmp_path}/a b", file_bytes=900, captured_at=captured_at
        )
    )
    assert [n_records for _, n_records, *_ in files] == [3, 3]
    archive_path = tmp_path / "a b/archives" / files[0][0]
    assert b"WARC-Date: 2024-05-06T00:00:00Z\r\n" in gzip.decompress(
        archive_path.read_bytes()
    )
    corrupted = (
        archive_path.read_bytes()[:40] + b"noise" + archive_path.read_bytes()[40:]
    )
    archive_path.write_bytes(corrupted)

    archives = find_archives(spark, str(archive_path.parent))
    recovered, gaps = recover_archives(archives, f"{tmp_path}/salvaged")
    assert sorted(collect_rows(recovered, "headers.warc-target-uri", "payload")) == [
        (url.replace(" ", "%20"), html.encode()) for _, url, html in rows[1:]
    ]
    [(file, offset, length, problem, payload)] = collect_rows(gaps)
    assert file.endswith(archive_path.name)
    assert (offset, problem, payload) == (0, "corrupt gzip member", corrupted[:length])


def test_empty_table_produces_no_archives(spark, tmp_path):
    assert (
        collect_rows(
            scan_archives(write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)))
        )
        == []
    )
