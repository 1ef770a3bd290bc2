"""Write pages to WARC archives and read archives, including corrupt ones."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwarden.folders import NewFolder
from loadwarden.functions.names import column
from loadwarden.llm.batches import CHUNK_BYTES, iter_chunks
from loadwarden.llm.rows import utf8_bytes
from loadwarden.llm.warc_format import CorruptRange, Record, format_record, scan
from loadwarden.operators.joins import lookup
from loadwarden.scratch import materialize

ENTRY_COLUMNS = """
    path string, offset long, length long, problem string, record_id string, record_type string, url string,
    refers_to string, page_id string, fields map<string, string>, http_head binary, payload binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new folder, and return each file's ``path``, ``records`` and ``bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a response
    record and the rest become revisit records with no payload. The ID is stored in ``WARC-Page-ID``. Each task
    writes one temporary file and renames it on completion, so task retries are idempotent.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A null ID sorts first and is omitted
    from the header. Every row produces a record; rows equal in all three columns produce identical records. Other
    columns are ignored. No files are written for empty input.
    """
    url = coalesce(column(url_column), lit("about:blank"))
    payload = utf8_bytes(html_column)
    payloads_df = pages_df.select(
        struct(column(id_column).alias("id"), make_valid_utf8(url).alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    duplicates_df = (
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .select("digest", "page")
        .groupBy("digest")
        .agg(F.min("page").alias("first"), count("*").alias("pages"))
        .where("pages > 1")
    )
    write_partition = partial(
        _write_file,
        folder=NewFolder(pages_df.sparkSession, folder).path,
        date=(captured_at or datetime.now())
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        compress=compress,
    )
    records_df = lookup(payloads_df, materialize(duplicates_df.drop("pages")), "digest")
    return materialize(
        records_df.mapInArrow(write_partition, "path string, records long, bytes long")
    )


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 28,
    through_spark: bool = False,
) -> DataFrame:
    """Read all valid records and corrupt byte ranges from the ``.warc`` and ``.warc.gz`` files under ``path``.

    Each row has a ``path``, ``offset`` and ``length``. Corrupt ranges add only ``problem``, while records have a
    null ``problem`` and populate the other ``ENTRY_COLUMNS``. Together they cover every byte, so nothing is dropped
    silently. Records larger than ``max_record_bytes`` are also reported as corrupt. Records salvaged from a corrupt
    gzip member have length 0: digests verify their content, but no checksum verifies their header fields. Empty
    files and folders produce no rows.

    Tasks stream their files through a small buffer. For a filesystem that only Spark can access, set
    ``through_spark`` to have Spark load each file in full instead.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = StructType.fromDDL(ENTRY_COLUMNS)
    read_partition = partial(
        _read_files, limit=max_record_bytes, schema=to_arrow_schema(schema)
    )
    return (
        reader.load(path)
        .select("path", *["content"] * through_spark)
        .mapInArrow(read_partition, schema)
    )


def get_quarantined_ranges(entries_df: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_warc`` skipped, with the reason for each."""
    return entries_df.where(col("problem").isNotNull()).select(
        "path", "offset", "length", "problem"
    )


def resolve_revisits(entries_df: DataFrame, *columns: str) -> DataFrame:
    """Return the valid records with an added ``original`` struct containing ``columns``.

    Revisits take these values from the record they refer to; other records use their own. The struct is null if
    the referenced record is missing. ``entries_df`` is read twice, so materialize it first.
    """
    records_df = entries_df.where(col("problem").isNull())
    original_struct = struct(*columns)
    is_revisit = col("record_type") == "revisit"
    originals_df = records_df.where(~is_revisit).select(
        col("record_id").alias("refers_to"), original_struct.alias("original")
    )
    revisits_df = lookup(
        records_df.where(is_revisit),
        originals_df.dropDuplicates(["refers_to"]),
        "refers_to",
    )
    return (
        records_df.where(~is_revisit)
        .withColumn("original", original_struct)
        .unionByName(revisits_df)
    )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['id'], page['url'], digest))).urn}>"


def _format_page_record(row: dict, date: str, compress: bool) -> bytes:
    page = row["page"]
    original_page = row["first"]
    digest = row["digest"]
    is_revisit = original_page not in (None, page)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields["WARC-Page-ID"] = str(page["id"])
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_page, digest),
            "WARC-Refers-To-Target-URI": original_page["url"],
            "WARC-Refers-To-Date": date,
        }
    http_head = _HTTP_HEAD.format(len(row["payload"])).encode()
    return format_record(
        fields, http_head if is_revisit else http_head + row["payload"], compress
    )


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for chunk in iter_chunks(batches, "payload") for row in chunk.to_pylist()
    )
    first_row = next(rows, None)
    if first_row is None:
        return
    task, (filesystem, fs_path) = TaskContext.get(), _resolve_filesystem(folder)
    filename = f"part-{task.partitionId():05}.warc{'.gz' * compress}"
    temp_path = f"{fs_path}/_attempt-{task.taskAttemptId()}"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        for row in chain([first_row], rows):
            file.write(_format_page_record(row, date, compress))
            record_count += 1
        file_size = file.tell()
    filesystem.move(temp_path, f"{fs_path}/{filename}")
    yield pa.record_batch(
        {
            "path": [f"{folder}/{filename}"],
            "records": [record_count],
            "bytes": [file_size],
        }
    )


def _entry_to_row(entry: Record | CorruptRange) -> dict:
    if isinstance(entry, CorruptRange):
        return entry._asdict()
    return entry._asdict() | {
        "record_id": entry.fields["warc-record-id"],
        "record_type": entry.fields["warc-type"],
        "url": entry.fields.get("warc-target-uri"),
        "refers_to": entry.fields.get("warc-refers-to"),
        "page_id": entry.fields.get("warc-page-id"),
    }


def _read_files(
    batches: Iterable[pa.RecordBatch], limit: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file_row in (row for batch in batches for row in batch.to_pylist()):
        with _open(file_row) as file:
            for entry in scan(file, limit):
                rows.append({"path": file_row["path"], **_entry_to_row(entry)})
                buffered_bytes += 1024 + len(rows[-1].get("payload", b""))
                if buffered_bytes >= 4 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _open(file_row: dict) -> pa.NativeFile:
    if "content" in file_row:
        return pa.BufferReader(file_row["content"])
    filesystem, fs_path = _resolve_filesystem(file_row["path"])
    return filesystem.open_input_file(fs_path)
