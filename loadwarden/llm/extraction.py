"""Extract the main text of web pages, using a suffix array per host to detect boilerplate.

A site's template is the content its pages share. The token streams of a host's pages are concatenated, and their
suffix array gives the number of distinct pages containing each long run of tokens. Blocks covered by frequently
repeated runs are removed, and the article is the region of the page where unique runs are concentrated.

Repetition alone is not enough: a host may have only one page, ads and comments vary between pages, and real
articles quote each other. Markup that labels an element as navigation, an ad, a comment and so on is therefore
used too. In an explicitly marked article, a paragraph in the article's own style is removed only if it appears
on nearly all of the host's pages.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    length,
    lower,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from loadwarden.functions.names import column
from loadwarden.llm.articles import RepetitionStats, find_article_blocks
from loadwarden.llm.batches import iter_chunks
from loadwarden.llm.markup import Block, Page, Region, parse_page
from loadwarden.llm.rows import utf8_bytes, text_or_empty, unwrap_rows
from loadwarden.llm.streams import TokenStream, decompress_pages, records
from loadwarden.llm.templates import (
    GROUP_KEY_COLUMNS,
    aggregate_split_host_templates,
    build_template,
)
from loadwarden.operators.joins import lookup
from loadwarden.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_blocks": pa.int64(),
        "n_removed": pa.int64(),
        "n_repeated": pa.int64(),
    }
)


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    group_pages: int = 128,
    group_bytes: int = 1 << 23,
) -> DataFrame:
    """Replace each page's HTML with its main ``text``: the article's blocks in order, one per line.

    A repeated run has at least ``min_tokens`` tokens (words and block starts) and appears on at least two of its
    host's pages, regardless of host size. ``n_blocks`` counts the page's visible blocks, ``n_removed`` the removed
    blocks, and ``n_repeated`` the removed blocks that are covered by repeated runs.

    Pages are parsed map-side, so only visible text is shuffled. A host with more than ``group_pages`` pages or
    ``group_bytes`` of HTML is hash-partitioned into groups of that size. Each group builds its own suffix array, and
    the counts are aggregated exactly across the host, so neither setting affects the result.

    Every row is returned. Null HTML is treated as empty and yields empty text. Pages whose URL has no host are
    treated as one host. Pages with identical text count once, so duplicate rows never turn an article into boilerplate.
    """
    if min_tokens < 1:
        raise ValueError("min_tokens must be positive")
    rows = pages.select(
        struct(*(column(name) for name in pages.columns if name != html_column)).alias(
            "row"
        ),
        lower(regexp_extract(text_or_empty(url_column), _HOST_PATTERN, 1)).alias(
            "host"
        ),
        xxhash64(column(id_column), column(url_column), column(html_column)).alias(
            "draw"
        ),
        utf8_bytes(html_column).alias("html"),
    )
    required_groups = greatest(
        count("*") / group_pages, F.sum(length("html")) / group_bytes
    )
    group_counts = rows.groupBy("host").agg(ceil(required_groups).alias("groups"))

    def build_schema(ddl: str) -> StructType:
        return StructType([rows.schema.toNullable()["row"], *StructType.fromDDL(ddl)])

    def extract(group: pa.Table, host_template: pa.Table) -> pa.Table:
        if not len(group):
            return pa.table(
                [group["row"], *_RESULT_SCHEMA.empty_table().columns],
                ["row", *_RESULT_SCHEMA.names],
            )
        return _extract_group(decompress_pages(group), host_template, min_tokens)

    parsed = rows.mapInArrow(
        _parse_html_batches,
        build_schema(
            "host string, draw long, text binary, blocks binary, regions binary"
        ),
    )
    split_hosts = materialize(group_counts.where("groups > 1"))
    salted = (
        lookup(parsed, split_hosts, "host")
        .fillna({"groups": 1})
        .withColumn("group", pmod("draw", "groups"))
    )
    grouped = salted.groupBy(*GROUP_KEY_COLUMNS)
    schema = build_schema(from_arrow_schema(_RESULT_SCHEMA).toDDL())
    if split_hosts.isEmpty():
        extracted = grouped.applyInArrow(
            lambda group: extract(group, group[:0]), schema
        )
    else:
        templates = aggregate_split_host_templates(salted, min_tokens, group_bytes)
        extracted = grouped.cogroup(templates.groupBy(*GROUP_KEY_COLUMNS)).applyInArrow(
            extract, schema
        )
    return unwrap_rows(extracted, {name: col(name) for name in extracted.columns[1:]})


def _parse_html_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        pages = [
            parse_page(source.decode("utf-8-sig", "replace"))
            for source in chunk["html"].to_pylist()
        ]
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("row", "host", "draw")},
                "text": [
                    zlib.compress("\n".join(page.texts).encode()) for page in pages
                ],
                "blocks": [np.array(page.blocks, np.int32).tobytes() for page in pages],
                "regions": [
                    np.array(page.regions, np.int32).tobytes() for page in pages
                ],
            }
        )


def _extract_group(
    group: pa.Table, host_template: pa.Table, min_tokens: int
) -> pa.Table:
    blocks, block_offsets = records(group["blocks"], Block)
    regions, region_offsets = records(group["regions"], Region)
    stream = TokenStream(group, min_tokens)
    template = build_template(group, stream, host_template, min_tokens)
    page_counts = stream.sharing(template.runs, template.counts).tolist()
    # A layout slot that mostly contains repeated text is part of the template, regardless of its content.
    slots = set(template.slots.tolist())

    results = []
    for page_idx, text in enumerate(group["text"].to_pylist()):
        block_slice = slice(block_offsets[page_idx], block_offsets[page_idx + 1])
        page = Page(
            text.decode().split("\n") if text else [],
            list(map(Block._make, blocks[block_slice].tolist())),
            list(
                map(
                    Region._make,
                    regions[
                        region_offsets[page_idx] : region_offsets[page_idx + 1]
                    ].tolist(),
                )
            ),
        )
        kept_indices = find_article_blocks(
            page, RepetitionStats(template.pages, page_counts[block_slice], slots)
        )
        removed_indices = set(range(len(page.texts))).difference(kept_indices)
        n_repeated = sum(
            page_counts[block_slice.start + i] > 1 for i in removed_indices
        )
        results.append(
            (
                "\n".join(page.texts[i] for i in kept_indices),
                len(page.texts),
                len(removed_indices),
                n_repeated,
            )
        )
    columns = pa.array(results, pa.struct(_RESULT_SCHEMA)).flatten()
    return pa.table([group["row"], *columns], ["row", *_RESULT_SCHEMA.names])
