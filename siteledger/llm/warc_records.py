"""Serialize WARC records (ISO 28500) and recover valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import suppress
from copy import copy
from itertools import chain, islice, pairwise
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_CORRUPT = "corrupt gzip member"
_TRUNCATED = "truncated gzip member"

_MAX_HEADER_BYTES = 1 << 20
_STEP_BYTES = 1 << 13
_WINDOW_BYTES = 4 << 20
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_INNER_GAP_BYTES = 1 << 18


class Record(NamedTuple):
    """A validated record and its byte range in the file.

    Keys in ``headers`` are lowercase.
    """

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range between valid records, with the validation error at its start.

    For a gap inside a gzip member, ``content`` holds the decompressed bytes.
    """

    offset: int
    length: int
    problem: str
    content: bytes | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def serialize_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record with its length and digest, gzipped unless ``gzip_level`` is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def recover_records(
    source: pa.NativeFile, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield valid records and gaps that cover every byte of an uncompressed or gzipped file.

    After a validation error, reading resumes at the next gzip member or version line that starts a
    valid record. The search begins one byte into the failed record, because an incorrect length
    may span valid records.

    A gzip member may contain any number of records. They are validated and yielded during
    decompression, so corruption affects only the data after it. The member's compressed byte range
    is divided among its records.
    """
    reader = _BufferedReader(source)
    position = 0
    emitted_end = 0
    inflater_position = 0
    problem = None
    while position < reader.size:
        try:
            if reader.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                member = _GzipMemberReader(reader, position)
                entries = _read_gzip_member(member, max_record_bytes)
            else:
                member, entries = None, [
                    _parse_uncompressed_record(reader, position, max_record_bytes)
                ]
            for entry in entries:
                if entry.offset > emitted_end:
                    yield Gap(emitted_end, entry.offset - emitted_end, problem)
                yield entry
                emitted_end, problem = entry.offset + entry.length, None
                inflater_position = member.inflater.position if member else 0
            position = emitted_end
        except _CorruptRecordError as exc:
            problem = problem or str(exc)
            position = _find_next_record_start(
                reader, max(position + 1, emitted_end), inflater_position
            )
    if emitted_end < reader.size:
        yield Gap(emitted_end, reader.size - emitted_end, problem)


class _BufferedReader:
    """Reads a file in large chunks and serves small or overlapping reads from the buffer."""

    def __init__(self, source: pa.NativeFile):
        self.size = source.size()
        self._source = source
        self._start = 0
        self._held = b""

    def read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        if count <= 0:
            return b""
        if not self._start <= offset <= self._start + len(self._held) - count:
            read_size = min(max(count, _WINDOW_BYTES), self.size - offset)
            self._start, self._held = offset, self._source.read_at(read_size, offset)
        return self._held[offset - self._start : offset - self._start + count]


class _Inflater:
    """Decompresses the gzip member at file offset ``position``, a few kilobytes at a time."""

    def __init__(self, reader: _BufferedReader, position: int):
        self.position, self.problem = position, None
        self._window = reader
        self._state = zlib.decompressobj(_GZIP_WBITS)

    @property
    def ended(self) -> bool:
        return self._state.eof or self.problem is not None

    def step(self) -> bytes:
        """Decompress the next chunk. On error, retry byte by byte to recover the partial output."""
        if not (chunk := self._window.read(self.position, _STEP_BYTES)):
            self.problem = _TRUNCATED
        saved_state = self._state.copy()
        try:
            return self._feed(chunk)
        except zlib.error:
            self._state, self.problem, content = saved_state, _CORRUPT, bytearray()
        with suppress(zlib.error):
            for i in range(len(chunk)):
                content += self._feed(chunk[i : i + 1])
        return bytes(content)

    def fork(self) -> "_Inflater":
        """Return an independent copy that continues from the current position."""
        clone = copy(self)
        clone._state = self._state.copy()
        return clone

    def _feed(self, chunk: bytes) -> bytes:
        content = self._state.decompress(chunk)
        self.position += len(chunk) - len(self._state.unused_data)
        return content


class _GzipMemberReader:
    """Reads the decompressed bytes of a gzip member, buffering only unconsumed data."""

    def __init__(self, reader: _BufferedReader, offset: int):
        self.offset = offset
        self.inflater = _Inflater(reader, offset)
        self._start, self._held = 0, bytearray()
        # (decompressed end offset, file start offset) for each buffered chunk.
        self._steps: deque[tuple[int, int]] = deque()

    def read(self, offset: int, count: int) -> bytes:
        skip_bytes = offset - self._start - len(self._held)
        if skip_bytes > _WINDOW_BYTES:
            return self._peek(skip_bytes, count)
        while (
            self._start + len(self._held) < offset + count and not self.inflater.ended
        ):
            chunk_start = self.inflater.position
            self._held += self.inflater.step()
            self._steps.append((self._start + len(self._held), chunk_start))
        return bytes(memoryview(self._held)[offset - self._start :][:count])

    def pass_to(self, offset: int) -> int:
        """Discard bytes before ``offset`` and return the file offset of the chunk they end in."""
        del self._held[: offset - self._start]
        self._start = offset
        while self._steps[0][0] < offset:
            self._steps.popleft()
        return self._steps[0][1]

    def _peek(self, skip_bytes: int, count: int) -> bytes:
        """Look ahead without buffering the skipped range, which a corrupt length may make huge."""
        lookahead, result = self.inflater.fork(), b""
        while len(result) < count and not lookahead.ended:
            content = lookahead.step()
            result = result + content[skip_bytes:]
            skip_bytes = max(skip_bytes - len(content), 0)
        return result[:count]


def _find_next_record_start(
    reader: _BufferedReader, position: int, inflater_position: int
) -> int:
    """Return the offset of the next gzip header or version line, or the file size if there is none.

    Version lines before ``inflater_position`` are skipped, as their records were already yielded.
    """
    for start in range(position, reader.size, _STEP_BYTES):
        for match in _RECORD_START_PATTERN.finditer(
            reader.read(start, _STEP_BYTES + _VERSION_BYTES)
        ):
            if match[0] == _GZIP_MAGIC or start + match.start() >= inflater_position:
                return start + match.start()
    return reader.size


def _read_gzip_member(
    member: _GzipMemberReader, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield a gzip member's records and gaps, then raise if decompression failed.

    A member with no valid record is rejected entirely. So is a single-record member with a bad
    checksum, because the corruption may be in that record's header.
    """
    entries = _iter_decompressed_records(member, max_record_bytes)
    inflater = member.inflater
    first_entries = list(islice(entries, 3))
    n_records = sum(isinstance(entry, Record) for entry in first_entries)
    if len(first_entries) < 3 and n_records <= (inflater.problem == _CORRUPT):
        raise _CorruptRecordError(
            inflater.problem
            or (first_entries[0].problem if first_entries else "empty gzip member")
        )
    for entry, next_entry in pairwise(chain(first_entries, entries, [None])):
        is_last = next_entry is None and not inflater.problem
        yield (
            entry._replace(length=inflater.position - entry.offset)
            if is_last
            else entry
        )
    if inflater.problem:
        raise _CorruptRecordError(inflater.problem)


def _iter_decompressed_records(
    member: _GzipMemberReader, max_record_bytes: int
) -> Iterator[Record | Gap]:
    position, file_offset = 0, member.offset
    while member.read(position, 1):
        try:
            entry = _parse_uncompressed_record(member, position, max_record_bytes)
        except _CorruptRecordError as exc:
            chunk = member.read(position, _INNER_GAP_BYTES + _VERSION_BYTES)
            match = _VERSION_LINE.search(chunk, 1)
            content = chunk[: match.start() if match else _INNER_GAP_BYTES]
            entry = Gap(position, len(content), str(exc), content)
        position += entry.length
        next_file_offset = member.pass_to(position)
        yield entry._replace(offset=file_offset, length=next_file_offset - file_offset)
        file_offset = next_file_offset


def _parse_uncompressed_record(
    reader: _BufferedReader | _GzipMemberReader, offset: int, max_record_bytes: int
) -> Record:
    prefix = reader.read(offset, _STEP_BYTES)
    if not _VERSION_LINE.match(prefix):
        raise _CorruptRecordError("no version line")
    if BLANK_LINE not in prefix:
        prefix = reader.read(offset, _MAX_HEADER_BYTES)
    header_bytes, terminator, _ = prefix.partition(BLANK_LINE)
    lines = _HEADER_FOLD_PATTERN.sub(" ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = [line.partition(":") for line in lines]
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not (
        terminator and all(colon for _, colon, _ in fields) and "warc-type" in headers
    ):
        raise _CorruptRecordError("malformed header")
    if [name.lower() for name, _, _ in fields].count("warc-type") > 1:
        raise _CorruptRecordError("header runs into the next record")
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise _CorruptRecordError("malformed length")

    block_start = offset + len(header_bytes) + len(BLANK_LINE)
    block_size = int(headers["content-length"])
    if reader.read(block_start + block_size, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    if block_size > max_record_bytes:
        raise _CorruptRecordError("record too large")
    block = reader.read(block_start, block_size)
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong digest")
    return Record(
        offset, block_start + block_size + len(BLANK_LINE) - offset, headers, block
    )


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Verify a base16 or base32 digest. Missing digests and unknown algorithms pass unchecked."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
