"""Line-level deduplication across documents, using only built-in DataFrame functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from loadwarden.llm.rows import row_key, text_or_empty, unwrap_rows, join_results
from loadwarden.llm.words import WHITESPACE
from loadwarden.operators.joins import lookup
from loadwarden.scratch import condensed, materialize


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_chars: int = 40,
    keep_last: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines of at least ``min_chars`` characters that appear in at least ``min_documents`` documents.

    Lines are split on line feeds and compared by a 128-bit hash after trimming whitespace and lowercasing ASCII
    letters. With ``keep_last``, a common line is retained in the document with the largest id that contains it.
    Adds ``n_lines``, ``n_dropped`` and ``kept_text``, which holds the remaining lines unchanged and in order.

    Every row is returned. A null or empty text counts as one empty line. Rows with the same id count as one
    document, as do all rows with a null id, which sorts first. Empty input produces an empty result.
    """
    key = row_key(id_column, text_column)
    lines_to_drop = _find_line_indices_to_drop(
        docs.select(key, text_or_empty(text_column).alias("text")),
        min_documents,
        min_chars,
        keep_last,
    )
    text = coalesce(col("row")[text_column], lit(""))
    lines = col("lines")
    dropped_indices = col("places")
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
    kept_text = concat_ws("\n", transform(kept_indices, lambda i: lines[i]))
    return unwrap_rows(
        join_results(docs, key, lines_to_drop).withColumn("lines", split(text, "\n")),
        {
            "n_lines": size(lines).cast("long"),
            "n_dropped": coalesce(array_size(dropped_indices), lit(0)).cast("long"),
            "kept_text": when(dropped_indices.isNull(), text).otherwise(kept_text),
        },
    )


def _ascii_lower(line: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster, but is only safe for pure ASCII lines."""
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)


@condensed
def _find_line_indices_to_drop(
    texts: DataFrame, min_documents: int, min_chars: int, keep_last: bool
) -> DataFrame:
    """Return the line indices (``places``) to drop for each ``key``. Shuffles hashes rather than line text."""
    line_hashes = materialize(
        texts.select("key", posexplode(split("text", "\n")).alias("place", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_chars)
        .select("key", "place", unhex(md5(_ascii_lower(col("line")))).alias("hash"))
    )
    # Deduplicate (hash, id) first to avoid skew: a hot line reaches its reducer as one partial count per partition.
    common_hashes = (
        line_hashes.select("hash", "key.id")
        .distinct()
        .groupBy("hash")
        .agg(count("*").alias("documents"), F.max("id").alias("last"))
        .filter(col("documents") >= min_documents)
    )
    return (
        lookup(line_hashes, materialize(common_hashes), "hash", "inner")
        .filter(~(lit(keep_last) & col("key.id").eqNullSafe(col("last"))))
        .groupBy("key")
        .agg(collect_set("place").alias("places"))
    )
