"""WARC (ISO 28500) record serialization and a corruption-tolerant scanner.

A record is accepted only if its gzip checksum, header, length, trailing line breaks and digest are all valid. After
any failure, the scanner resynchronizes at the next gzip member or version line.

A gzip member may contain many records, or an entire archive of any size. If such a member is corrupt, the records
preceding the corruption are still salvaged, provided they can be verified against their own digests.
"""

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_START = re.compile(re.escape(_GZIP_MAGIC))
_ANY_START = re.compile(_MEMBER_START.pattern + b"|" + _VERSION_LINE.pattern)
_FIELD_LINE = rb"(?:[ \t]|[^\r:]*+:)(?:[^\r]++|\r(?!\n))*+\r\n"
_MAX_HEADER_LINES = 1000
_HEADER_LINES = re.compile(
    rb"%s(?:%s){0,%d}+" % (_VERSION_LINE.pattern, _FIELD_LINE, _MAX_HEADER_LINES)
)
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 22
_BUFFER_BYTES = 1 << 22
# Deflate expands by at most about 1000x, so this also bounds the decompressed size of each chunk.
_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A valid record with lowercase field names. In a gzip file, the offset and length are those of its member.

    A record salvaged from a corrupt member has length 0, since that member's bytes are reported as a corrupt range.
    """

    offset: int
    length: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range containing no valid record, with its first validation error."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. ``end`` is the corrupt record's end offset, if its framing is intact."""

    def __init__(self, problem: str, end: int | None = None):
        super().__init__(problem)
        self.end = end


def format_record(
    fields: Mapping[str, str], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record, adding its length and block digest. Control characters in values are percent-encoded."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    lines = (
        f"{name}: {_CONTROL_CHARACTER.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
        for name, value in header_fields.items()
    )
    header = "\r\n".join(("WARC/1.1", *lines, f"Content-Length: {len(block)}")).encode()
    record = b"".join((header, _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def scan(file: pa.NativeFile, max_record_bytes: int) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a plain or gzip file, which together cover every byte."""
    return _scan(_BufferedFileReader(file), max_record_bytes, _ANY_START)


class _BufferedFileReader:
    """Random-access file reader backed by a single buffer."""

    def __init__(self, file: "pa.NativeFile | _Member"):
        self._file = file
        self._start = 0
        self._buffer = b""
        self.size = file.size()

    def read(self, offset: int, count: int) -> bytes:
        end = min(offset + count, self.size)
        if offset < end and (
            offset < self._start or end > self._start + len(self._buffer)
        ):
            self._start = offset
            self._buffer = self._file.read_at(
                min(max(count, _BUFFER_BYTES), self.size - offset), offset
            )
        return self._buffer[offset - self._start : end - self._start]

    def find(self, pattern: re.Pattern, offset: int) -> int:
        """Return the offset of the next match, or the file size if none. Supports matches of up to 16 bytes."""
        step = 1 << 13
        for start in range(offset, self.size, step):
            if match := pattern.search(self.read(start, step + 16)):
                return start + match.start()
        return self.size


class _GzipMemberReader:
    """Random-access reader for as much of a gzip member as can be decompressed.

    ``end`` is the member's end offset unless ``problem`` is set. Only the first buffer of content is cached;
    later buffers are decompressed again from decompressor checkpoints.
    """

    def __init__(self, source: _BufferedFileReader, offset: int):
        self._source = source
        self._size = 0
        self._states = []
        self.end = offset
        self.problem = None
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        initial_parts = []
        while not decompressor.eof:
            if (
                self._size
                >= (self._states[-1][0] if self._states else 0) + _BUFFER_BYTES
            ):
                self._states.append((self._size, self.end, decompressor.copy()))
            if not (chunk := source.read(self.end, _CHUNK_BYTES)):
                self.problem = "the gzip member is cut off"
                break
            try:
                part = decompressor.decompress(chunk)
            except zlib.error:
                self.problem = "the gzip member is corrupt"
                break
            self._size += len(part)
            self.end += len(chunk) - len(decompressor.unused_data)
            if not self._states:
                initial_parts.append(part)
        self._opening = b"".join(initial_parts)

    def size(self) -> int:
        return self._size

    def read_at(self, count: int, offset: int) -> bytes:
        parts = [self._opening[offset : offset + count]]
        if len(parts[0]) < count:
            checkpoint_index = max(
                bisect_right(self._states, offset, key=lambda state: state[0]) - 1, 0
            )
            start, compressed_offset, checkpoint = self._states[checkpoint_index]
            decompressor = checkpoint.copy()
            while start < offset + count:
                part = decompressor.decompress(
                    self._source.read(compressed_offset, _CHUNK_BYTES)
                )
                parts.append(part[max(offset - start, 0) : offset + count - start])
                start = start + len(part)
                compressed_offset = compressed_offset + _CHUNK_BYTES
        return b"".join(parts)


def _scan(
    source: _BufferedFileReader, limit: int, start_pattern: re.Pattern
) -> Iterator[Record | CorruptRange]:
    offset, corrupt_range = 0, None
    while offset < source.size:
        is_gzip_member = (
            start_pattern is _ANY_START
            and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        )
        try:
            for entry in (
                _read_member(source, offset, limit)
                if is_gzip_member
                else [_read_record(source, offset, limit)]
            ):
                if corrupt_range:
                    yield corrupt_range._replace(length=offset - corrupt_range.offset)
                    corrupt_range = None
                yield entry
            offset += entry.length
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = error.end or source.find(start_pattern, offset + 1)
    if corrupt_range:
        yield corrupt_range._replace(length=source.size - corrupt_range.offset)


def _read_member(
    source: _BufferedFileReader, offset: int, limit: int
) -> Iterator[Record | CorruptRange]:
    member = _GzipMemberReader(source, offset)
    content = _BufferedFileReader(member)
    length = member.end - offset
    if member.problem:
        end = None
        for record in _salvage_records(content, limit):
            # Skip past records stored uncompressed in the member so that they are not read twice.
            end = end or min(
                source.find(_MEMBER_START, offset + 1),
                source.find(_ANY_START, member.end),
            )
            yield record._replace(offset=offset, length=0)
        raise _CorruptRecordError(member.problem, end)
    if not content.size:
        yield CorruptRange(offset, length, "the gzip member is empty")
    for entry in _scan(content, limit, _VERSION_LINE):
        if isinstance(entry, CorruptRange) and entry.length == content.size > limit:
            entry = entry._replace(problem="the gzip member is too large")
        yield entry._replace(offset=offset, length=length)


def _salvage_records(content: _BufferedFileReader, limit: int) -> Iterator[Record]:
    """Yield the records in a corrupt member that have a supported digest and are followed by another record."""
    for entry in _scan(content, limit, _VERSION_LINE):
        if isinstance(entry, Record):
            digest = entry.fields.get("warc-block-digest") or entry.fields.get(
                "warc-payload-digest", ""
            )
            if _parse_digest_algorithm(digest) and _VERSION_LINE.match(
                content.read(entry.offset + entry.length, 16)
            ):
                yield entry
        elif entry.offset == 0:
            # If the first record is corrupt, any apparent records after it may be part of its payload.
            return


def _read_record(source: _BufferedFileReader, offset: int, limit: int) -> Record:
    fields, block_start = _read_header(source, offset)
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("the length is not a number")
    length = int(fields["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if source.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("the record does not end at its stated length")

    def make_record_error(problem: str) -> _CorruptRecordError:
        # Skip the whole record so that an archive nested in its payload is not parsed as top-level records.
        return _CorruptRecordError(
            problem,
            (
                end
                if end == source.size or _ANY_START.match(source.read(end, 16))
                else None
            ),
        )

    if length > limit:
        raise make_record_error("the record is too large")
    block = source.read(block_start, length)
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if "warc-block-digest" in fields:
        if not _digest_matches(fields["warc-block-digest"], block):
            raise make_record_error("the block digest differs")
    elif fields["warc-type"] != "revisit" and not _digest_matches(
        fields.get("warc-payload-digest", ""), payload
    ):
        raise make_record_error("the payload digest differs")
    return Record(offset, end - offset, fields, http_head, payload)


def _read_header(
    source: _BufferedFileReader, offset: int
) -> tuple[dict[str, str], int]:
    """Parse a record header and return its fields and the offset of the content block."""
    # Stop at the first line that is not a header field, so false-positive record starts are cheap to reject.
    read_size = 1 << 11
    while True:
        buffer = source.read(offset, read_size)
        if not (header := _HEADER_LINES.match(buffer)):
            raise _CorruptRecordError("there is no version line")
        line_end = buffer.find(b"\r\n", header.end())
        if line_end >= 0 or len(buffer) < read_size or read_size >= _MAX_HEADER_BYTES:
            break
        read_size *= 2
    length = header.end() - 2
    overlaps_next_record = (
        _VERSION_LINE.search(buffer, 1, length)
        and buffer[:length].lower().count(b"\nwarc-type:") > 1
    )
    if line_end < 0 or overlaps_next_record:
        raise _CorruptRecordError("the header is cut off")
    if line_end > header.end():
        raise _CorruptRecordError("the header is malformed")
    lines = _FOLDED_LINE.sub(" ", buffer[:length].decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("the header is malformed")
    return fields, offset + length + len(_BLANK_LINE)


def _parse_digest_algorithm(digest: str) -> str | None:
    name = digest.lower().partition(":")[0].replace("-", "")
    return name if name in _DIGEST_ALGORITHMS else None


def _digest_matches(expected_digest: str, content: bytes) -> bool:
    """Check content against a hex or Base32 digest. Unknown algorithms cannot be verified and are accepted."""
    if not (algorithm := _parse_digest_algorithm(expected_digest)):
        return True
    expected = expected_digest.lower().partition(":")[2]
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")
