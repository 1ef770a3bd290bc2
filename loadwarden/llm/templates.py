"""Per-host template detection, with exact counts regardless of how many tasks a host is split across.

A token run is shared if it occurs on at least two distinct pages of a host, whatever the host's size. A host that fits
in one task is counted directly from its suffix array. Larger hosts are partitioned into groups and counted in steps:

1. Deduplicate pages by text across all groups, so that each text is counted once.
2. Get each run's page count from its group's suffix array, then sum the counts per host by a short prefix of the run
   hash. Each sum is an upper bound, so runs below the threshold cannot be shared. This prunes most runs while
   shuffling a fraction of the bytes that full hashes would need.
3. Sum the remaining candidate runs by full hash and send each group the totals for the runs it contains.
4. Have each group vote on which layout paths the shared runs cover, then sum the votes per host to decide.

All steps run in one query and reuse one shuffle of the pages, so each page is parsed and shuffled only once.
"""

import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadwarden.llm.batches import flatten_lists, lengths_to_offsets, iter_runs
from loadwarden.llm.streams import TokenStream, distinct_run_hashes, decompress_pages
from loadwarden.operators.joins import union_by_name

GROUP_KEY_COLUMNS = ["host", "group"]
MIN_SHARED_PAGES = 2

# Hash prefixes per byte of host text. Lower values shorten prefixes but leave more runs for step 3; results are equal.
_PREFIXES_PER_BYTE = 5
_GROUP_KEY_FIELDS = {"host": pa.string(), "group": pa.int64()}
# "places" holds indices into a group's sorted run hashes. Both "places" and "keys" are delta-encoded for the shuffle.
_COUNTS_SCHEMA = pa.schema(
    _GROUP_KEY_FIELDS
    | {"bucket": pa.int64()}
    | dict.fromkeys(["places", "keys", "counts"], pa.binary())
)
_SUMS_SCHEMA = pa.schema(
    _GROUP_KEY_FIELDS | dict.fromkeys(["places", "counts"], pa.binary())
)
_VOTES_SCHEMA = pa.schema(
    _GROUP_KEY_FIELDS | dict.fromkeys(["path", "pages", "majority"], pa.int64())
)


class Template(NamedTuple):
    """A group's shared ``runs``, their ``counts`` over the host's distinct ``pages``, and paths they mostly cover."""

    pages: int
    runs: np.ndarray
    counts: np.ndarray
    slots: np.ndarray


def build_template(
    group: pa.Table, stream: TokenStream, host_totals: pa.Table, min_tokens: int
) -> Template:
    """Build the template for a group and its ``stream``, from ``host_totals`` if the host is split, else locally."""
    if group["groups"][0].as_py() > 1:
        run_indices, counts = _unpack_shared_counts(host_totals)
        template_paths = flatten_lists(host_totals["slots"])[0]
        return Template(
            pc.max(host_totals["host_pages"]).as_py() or 0,
            distinct_run_hashes(stream)[run_indices],
            counts,
            template_paths,
        )
    deduplicated_stream = TokenStream(_deduplicate_pages(group), min_tokens)
    run_hashes, counts = deduplicated_stream.runs()
    run_hashes = run_hashes[counts >= MIN_SHARED_PAGES]
    counts = counts[counts >= MIN_SHARED_PAGES]
    paths, path_page_counts, vote_margins = deduplicated_stream.paths(run_hashes)
    return Template(
        deduplicated_stream.pages,
        run_hashes,
        counts,
        paths[(path_page_counts >= MIN_SHARED_PAGES) & (vote_margins > 0)],
    )


def aggregate_split_host_templates(
    pages_df: DataFrame, min_tokens: int, bucket_bytes: int
) -> DataFrame:
    """Return host-level totals for the runs and paths in each group, for hosts split across multiple groups.

    Each page's ``group`` in ``pages_df`` must equal its ``draw`` modulo its host's ``groups``. Run counts are
    aggregated in buckets that each correspond to ``bucket_bytes`` of the host's text.
    """
    digests_df = pages_df.groupBy(*GROUP_KEY_COLUMNS).applyInArrow(
        _compute_page_digests,
        "host string, groups long, draw long, digest binary, size int",
    )
    canonical_pages_df = digests_df.groupBy("host", "groups", "digest", "size").agg(
        F.min("draw").alias("draw")
    )
    canonical_draws_df = canonical_pages_df.groupBy(
        "host", pmod("draw", "groups").alias("group")
    ).agg(collect_list("draw").alias("draws"))
    host_sizes_df = (
        canonical_pages_df.groupBy("host", "groups")
        .agg(count("draw").alias("host_pages"), F.sum("size").alias("host_bytes"))
        .withColumn("group", explode(sequence(lit(0), col("groups") - 1)))
        .drop("groups")
    )

    def compute_group_stats(
        stats_func: Callable[[_GroupCounts], pa.Table],
        schema: pa.Schema,
        *totals_dfs: DataFrame,
    ) -> DataFrame:
        def process_group(group: pa.Table, metadata: pa.Table) -> pa.Table:
            if not len(group) or not len(metadata):
                return schema.empty_table()
            return stats_func(
                _GroupCounts(
                    decompress_pages(group), metadata, min_tokens, bucket_bytes
                )
            )

        cogrouped = pages_df.groupBy(*GROUP_KEY_COLUMNS).cogroup(
            union_by_name(canonical_draws_df, host_sizes_df, *totals_dfs).groupBy(
                *GROUP_KEY_COLUMNS
            )
        )
        return cogrouped.applyInArrow(process_group, from_arrow_schema(schema))

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("host", "bucket").applyInArrow(
            _sum_bucket, from_arrow_schema(_SUMS_SCHEMA)
        )

    candidate_runs_df = sum_counts(
        compute_group_stats(_GroupCounts.prefix_counts, _COUNTS_SCHEMA)
    )
    shared_runs_df = sum_counts(
        compute_group_stats(_GroupCounts.run_counts, _COUNTS_SCHEMA, candidate_runs_df)
    )
    template_paths_df = (
        compute_group_stats(_GroupCounts.votes, _VOTES_SCHEMA, shared_runs_df)
        .groupBy("host", "path")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("majority").alias("majority"),
            collect_set("group").alias("groups"),
        )
        .where((col("pages") >= MIN_SHARED_PAGES) & (col("majority") > 0))
        .select("host", explode("groups").alias("group"), array("path").alias("slots"))
    )
    return union_by_name(host_sizes_df, shared_runs_df, template_paths_df)


class _GroupCounts:
    """Partial counts for one group of a split host. Duplicates counted elsewhere emit zeros to receive the totals."""

    def __init__(
        self, group: pa.Table, metadata: pa.Table, min_tokens: int, bucket_bytes: int
    ):
        self._sender = {name: group[name][0].as_py() for name in GROUP_KEY_COLUMNS}
        self._notes = metadata
        pages = _deduplicate_pages(group)
        is_canonical = np.isin(
            pages["draw"].to_numpy(), flatten_lists(metadata["draws"])[0]
        )
        self._counted, self._copies = (
            TokenStream(pages.filter(mask), min_tokens)
            for mask in (is_canonical, ~is_canonical)
        )
        self._runs = distinct_run_hashes(self._counted, self._copies)
        num_prefixes = _PREFIXES_PER_BYTE * pc.max(metadata["host_bytes"]).as_py()
        self._prefixes = (
            self._runs.view(np.uint64) // np.uint64(2**64 // num_prefixes)
        ).view(np.int64)
        self._buckets = self._prefixes // _PREFIXES_PER_BYTE // bucket_bytes

    def prefix_counts(self) -> pa.Table:
        run_hashes, page_counts = self._counted.runs()
        counts = np.zeros(len(self._runs), np.int64)
        counts[pc.index_in(run_hashes, pa.array(self._runs)).to_numpy()] = page_counts
        return self._in_buckets(np.arange(len(counts)), self._prefixes, counts)

    def run_counts(self) -> pa.Table:
        run_indices = np.sort(_unpack_shared_counts(self._notes)[0])
        return self._in_buckets(
            run_indices,
            self._runs[run_indices],
            self._counted.pages_with(self._runs[run_indices]),
        )

    def votes(self) -> pa.Table:
        run_hashes = self._runs[_unpack_shared_counts(self._notes)[0]]
        (paths, *path_stats), duplicate_page_paths = (
            self._counted.paths(run_hashes),
            self._copies.paths(run_hashes)[0],
        )
        value_columns = [
            np.append(paths, duplicate_page_paths),
            *(np.pad(values, (0, len(duplicate_page_paths))) for values in path_stats),
        ]
        key_columns = (
            pa.repeat(value, len(value_columns[0])) for value in self._sender.values()
        )
        return pa.table([*key_columns, *value_columns], schema=_VOTES_SCHEMA)

    def _in_buckets(
        self, run_indices: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        bucket_ids = self._buckets[run_indices]
        rows = [
            {
                **self._sender,
                "bucket": int(bucket_ids[start]),
                "places": _compress_integers(
                    np.diff(run_indices[start:end], prepend=0)
                ),
                "keys": _compress_integers(np.diff(keys[start:end], prepend=0)),
                "counts": _compress_integers(counts[start:end]),
            }
            for start, end in iter_runs(bucket_ids)
        ]
        return pa.Table.from_pylist(rows, _COUNTS_SCHEMA)


def _sum_bucket(bucket: pa.Table) -> pa.Table:
    """Sum partial counts by key and return, for each group, its totals that are at least ``MIN_SHARED_PAGES``."""
    input_rows = bucket.to_pylist()
    keys = [_decompress_integers(row["keys"]).cumsum() for row in input_rows]
    key_indices = np.unique(np.concatenate(keys), return_inverse=True)[1]
    totals = np.bincount(
        key_indices,
        np.concatenate([_decompress_integers(row["counts"]) for row in input_rows]),
    ).astype(np.int64)
    output_rows = []
    for row, row_totals in zip(
        input_rows,
        np.split(totals[key_indices], lengths_to_offsets(list(map(len, keys)))[1:-1]),
    ):
        if (meets_threshold := row_totals >= MIN_SHARED_PAGES).any():
            run_indices = _decompress_integers(row["places"]).cumsum()[meets_threshold]
            output_rows.append(
                row
                | {
                    "places": _compress_integers(np.diff(run_indices, prepend=0)),
                    "counts": _compress_integers(row_totals[meets_threshold]),
                }
            )
    return pa.Table.from_pylist(output_rows, _SUMS_SCHEMA)


def _unpack_shared_counts(metadata: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the indices and host-level totals of a group's runs that reached ``MIN_SHARED_PAGES``."""
    index_deltas, counts = (
        map(_decompress_integers, metadata[name].drop_null().to_pylist())
        for name in ("places", "counts")
    )
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *map(np.cumsum, index_deltas)]), np.concatenate(
        [empty, *counts]
    )


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so that small values take only a few bits."""
    byte_width = int(values.view(np.uint64).max()).bit_length() // 8 + 1
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    compressed_planes = [
        compressor.compress(plane.tobytes()) + compressor.flush(zlib.Z_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([len(planes)]), *compressed_planes, compressor.flush()])


def _decompress_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed[1:]), np.uint8).reshape(packed[0], -1)
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    value_bytes[:, : len(planes)] = planes.T
    return value_bytes.view("<i8").ravel()


def _deduplicate_pages(group: pa.Table) -> pa.Table:
    """Deduplicate pages by text, keeping the one with the lowest ``draw``. Pages without text are dropped."""
    sorted_pages = group.sort_by([("draw", "descending")])
    index_by_text = {
        text: index
        for index, text in enumerate(sorted_pages["text"].to_pylist())
        if text
    }
    return sorted_pages.take(np.array(list(index_by_text.values()), np.int64))


def _compute_page_digests(group: pa.Table) -> pa.Table:
    pages = _deduplicate_pages(
        decompress_pages(group.filter(pc.greater(group["groups"], 1)))
    )
    digests = pa.array(
        map(xxhash.xxh3_128_digest, pages["text"].to_pylist()), pa.binary()
    )
    digest_table = pages.select(["host", "groups", "draw"]).append_column(
        "digest", digests
    )
    return digest_table.append_column("size", pc.binary_length(pages["text"]))
