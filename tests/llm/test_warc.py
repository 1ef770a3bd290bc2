"""Round-trip tests for WARC files. All corruption is deliberately injected into synthetic records."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadwarden.llm.warc import (
    get_quarantined_ranges,
    read_warc,
    resolve_revisits,
    write_warc,
)
from loadwarden.llm.warc_format import CorruptRange, Record, format_record, scan
from tests.llm import plain
from tests.llm.plain import generate_text
from tests.support import assert_same_rows


def make_warc_record(
    record_id: int, compress: bool, block: bytes | None = None
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": str(record_id),
        "WARC-Date": "2024-01-31T12:00:00Z",
    }
    return format_record(
        fields,
        generate_text(record_id, 20 + record_id).encode() if block is None else block,
        compress,
    )


def scan_record_ids_and_gaps(content: bytes, limit: int = 1 << 20) -> list:
    """Return the ID of each valid record and a CorruptRange for each corrupt byte range, in scan order."""
    entries = scan(pa.BufferReader(content), limit)
    return [
        entry.fields["warc-record-id"] if isinstance(entry, Record) else entry
        for entry in entries
    ]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@plain.deterministic_settings
@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=20),
)
def test_corruption_is_isolated_to_one_record_and_scan_covers_every_byte(
    compress, corrupt_id, offset_fraction, delete_length, noise
):
    records = [make_warc_record(record_id, compress) for record_id in range(5)]
    start = int(offset_fraction * len(records[corrupt_id]))
    records[corrupt_id] = (
        records[corrupt_id][:start]
        + noise
        + records[corrupt_id][start + delete_length :]
    )
    entries = list(scan(pa.BufferReader(b"".join(records)), 1 << 20))
    payloads = {
        entry.fields["warc-record-id"]: entry.payload
        for entry in entries
        if isinstance(entry, Record)
    }
    assert all(
        payloads[str(record_id)] == generate_text(record_id, 20 + record_id).encode()
        for record_id in range(5)
        if record_id != corrupt_id
    )
    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [0, *end_offsets] == [
        *(entry.offset for entry in entries),
        sum(map(len, records)),
    ]


def test_corrupt_ranges_report_offset_length_and_reason():
    first, second, third = (make_warc_record(record_id, True) for record_id in range(3))
    bit_flipped = second[:40] + bytes([second[40] ^ 1]) + second[41:]
    assert scan_record_ids_and_gaps(
        b"junk" + first + bit_flipped + make_warc_record(7, False) + third[:-5]
    ) == [
        CorruptRange(0, 4, "there is no version line"),
        "0",
        CorruptRange(4 + len(first), len(second), "the gzip member is corrupt"),
        "7",
        CorruptRange(
            4 + len(first + second + make_warc_record(7, False)),
            len(third) - 5,
            "the gzip member is cut off",
        ),
    ]


def test_archive_nested_in_payload_is_not_parsed_as_records():
    outer = make_warc_record(
        1, False, b"x" + make_warc_record(2, False) + make_warc_record(3, True)
    )
    assert scan_record_ids_and_gaps(outer) == ["1"]
    corrupted = outer.replace(b"xWARC", b"yWARC")
    assert scan_record_ids_and_gaps(corrupted + make_warc_record(4, False)) == [
        CorruptRange(0, len(outer), "the block digest differs"),
        "4",
    ]


def test_scan_accepts_third_party_formats_and_rejects_oversized_gzip_members():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n old\r\nWARC-Date: 2010"
    )
    legacy_record = f"{header}\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n".encode()
    assert scan_record_ids_and_gaps(
        gzip.compress(legacy_record + make_warc_record(1, False))
    ) == ["old", "1"]
    assert (
        scan_record_ids_and_gaps(legacy_record.replace(b"abc\r", b"abd\r"))[0].problem
        == "the payload digest differs"
    )
    gzip_bomb = make_warc_record(1, True, bytes(10**6))
    assert scan_record_ids_and_gaps(
        gzip_bomb + make_warc_record(2, True), limit=1000
    ) == [CorruptRange(0, len(gzip_bomb), "the gzip member is too large"), "2"]


def test_multi_record_gzip_member_may_exceed_record_size_limit():
    blocks = [
        generate_text(record_id, 50).encode() * (20_000 if record_id == 7 else 1000)
        for record_id in range(40)
    ]
    archive = gzip.compress(
        b"".join(
            make_warc_record(record_id, False, block)
            for record_id, block in enumerate(blocks)
        ),
        1,
    )
    entries = scan(
        pa.BufferReader(archive + make_warc_record(40, True, b"last")), 1 << 23
    )
    assert [entry.payload for entry in entries] == [*blocks, b"last"]


@pytest.mark.parametrize("level", [0, 6])
def test_complete_records_in_truncated_gzip_member_are_recovered_once(level):
    truncated = gzip.compress(
        b"".join(make_warc_record(record_id, False) for record_id in range(50)), level
    )[:-30]
    assert scan_record_ids_and_gaps(truncated) == [
        *map(str, range(49)),
        CorruptRange(0, len(truncated), "the gzip member is cut off"),
    ]
    assert scan_record_ids_and_gaps(truncated + make_warc_record(50, True))[-1] == "50"


def test_gzip_recovery_skips_nested_records_and_records_without_a_digest():
    inner = b"".join(make_warc_record(record_id, False) for record_id in range(5))
    for member in (
        make_warc_record(9, True, inner),
        gzip.compress(inner.replace(b"WARC-Block-Digest", b"Note")),
    ):
        assert scan_record_ids_and_gaps(member[:-30]) == [
            CorruptRange(0, len(member) - 30, "the gzip member is cut off")
        ]


def test_scan_handles_spurious_version_lines_and_a_very_long_header():
    noise = b"WARC/1.1\r\n" * 30_000
    long_header_record = make_warc_record(1, False).replace(
        b"WARC-Date", b"WARC-Target-URI: " + b"u" * 100_000 + b"\r\nWARC-Date"
    )
    assert scan_record_ids_and_gaps(noise + long_header_record) == [
        CorruptRange(0, len(noise), "the header is malformed"),
        "1",
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    shared_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\0"
    rows = [
        (9, "u9", shared_html),
        (3, "u3", shared_html),
        (5, None, shared_html),
        (5, None, shared_html),
        (6, "u6", generate_text(1, 900_000)),
    ]
    rows += [
        (1, "u1", "x" * 99),
        (2, "u2", "x" * 99),
        (7, "line\r\nbreak", warc_like_html),
        (8, "u8", None),
        (None, "u", ""),
    ]
    output_dir = str(tmp_path / "crawl 100%")
    crawl_time = datetime(2024, 1, 31, 12, tzinfo=UTC)
    files = write_warc(
        plain.with_conflicting_columns(pages(spark, rows)),
        output_dir,
        crawl_time,
        compress=compress,
    )
    assert sum(file.records for file in files.collect()) == len(rows)

    resolved_rows = resolve_revisits(
        read_warc(spark, output_dir, through_spark=not compress), "page_id", "payload"
    ).collect()
    assert_same_rows(
        [
            (
                row.page_id,
                row.record_type,
                row.original.page_id,
                row.original.payload.decode(),
            )
            for row in resolved_rows
        ],
        [
            (
                page_id and str(page_id),
                *(
                    ("revisit", "3")
                    if page_id in (5, 9)
                    else ("response", page_id and str(page_id))
                ),
                html or "",
            )
            for page_id, _, html in rows
        ],
    )
    assert {"about:blank", "line%0D%0Abreak"} < {row.url for row in resolved_rows}
    assert {row.fields["warc-date"] for row in resolved_rows} == {
        "2024-01-31T12:00:00Z"
    }
    assert not any(row.payload for row in resolved_rows if row.record_type == "revisit")


def test_corrupt_record_is_quarantined_and_its_revisits_are_unresolved(spark, tmp_path):
    rows = [
        (1, "a", generate_text(1, 50)),
        (2, "b", generate_text(1, 50)),
        (3, "c", "other"),
    ]
    write_warc(pages(spark, rows).coalesce(1), str(tmp_path / "crawl"))
    [file] = (tmp_path / "crawl").glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") == 3
    file.write_bytes(file.read_bytes()[30:])
    entries = read_warc(spark, str(tmp_path / "crawl"))
    assert [
        (row.path.endswith(file.name), row.offset)
        for row in get_quarantined_ranges(entries).collect()
    ] == [(True, 0)]
    assert_same_rows(
        resolve_revisits(entries, "url").select("url", "original.url"),
        [("b", None), ("c", "c")],
    )


def test_empty_input_writes_no_records_and_existing_output_directory_is_rejected(
    spark, tmp_path
):
    assert write_warc(pages(spark, []), str(tmp_path / "crawl")).collect() == []
    assert read_warc(spark, str(tmp_path / "crawl")).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(tmp_path / "crawl"))
