"""Mix sources according to target weights, using only built-in DataFrame functions.

``compute_source_sizes`` aggregates the size of each source, and the caller assigns the weights.
``compute_source_targets`` converts the weights to token budgets, ``allocate_token_budgets`` allocates those budgets
to documents, and ``repeat_documents`` expands the allocation into output rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    split,
    sqrt,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from loadwarden.functions.names import column
from loadwarden.llm.rows import wrap_rows, text_or_empty, unwrap_rows
from loadwarden.operators.joins import lookup
from loadwarden.operators.ordered import with_row_number
from loadwarden.scratch import condensed, materialize

# ASCII whitespace characters used as word delimiters.
_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def word_count(text_column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(
        text_or_empty(text_column), lit(f"[^{_WHITESPACE_CHARS}]+")
    ).cast("long")


def _size(size_column: str) -> Column:
    return greatest(column(size_column).cast("long"), lit(0))


def compute_source_sizes(
    docs: DataFrame, source_column: str = "source", size_column: str = "size"
) -> DataFrame:
    """Return the ``documents`` count and total ``source_size`` per ``source``, including the null source."""
    return materialize(
        docs.groupBy(column(source_column).alias("source")).agg(
            count("*").alias("documents"),
            F.sum(_size(size_column)).alias("source_size"),
        )
    )


@condensed
def weigh_in_turn(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin, with sources sorted by code point and nulls last."""
    ordered = sources.orderBy(col("source").asc_nulls_last()).withColumn(
        "place", monotonically_increasing_id()
    )
    numbered = with_row_number(materialize(ordered), [], ["place"], "turn")
    weight = lit([float(weight) for weight in weights])[
        ((col("turn") - 1) % len(weights)).cast("int")
    ]
    return numbered.withColumn("weight", weight).drop("place", "turn")


def compute_source_targets(
    sources: DataFrame, total: float | None = None, max_epochs: float = 3
) -> DataFrame:
    """Add each source's ``target``: its share of ``total`` by ``weight``, capped at ``max_epochs`` times its size.

    Excess budget from capped sources is redistributed to the others until no source exceeds its cap or all are
    capped. ``total`` defaults to the combined size of all sources. Null weights are treated as 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    # Each iteration raises the budget per unit of weight to redistribute the excess from capped sources.
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        corpus_size, n_capped, allocated, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = max(
            scale,
            ((corpus_size if total is None else total) - (allocated or 0))
            / uncapped_weight,
        )
        prev_n_capped = n_capped


def allocate_token_budgets(
    docs: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    range_rows: int = 200,
) -> DataFrame:
    """Add ``taken``, the number of tokens sampled from each document, so that every source meets its target exactly.

    Within a source, documents are ordered by a hash of their ids, and ``offset`` is the cumulative size of the
    preceding documents. The rounded target is split into full epochs, which include every document, and a
    remainder, which includes documents up to that offset and truncates the one that crosses it. The
    ``source_size`` and ``target`` columns are also added.

    Documents are range-partitioned by hash, with at least ``range_rows`` rows per range, or about the square root
    of the row count for a large source. Each range's running total starts from the sum of the preceding ranges, so
    no task sorts an entire source. ``docs`` is read twice; materialize it first if its sizes are costly to compute.

    All input rows are returned. Null or negative sizes are treated as 0. Null is a valid source, and a source with
    no target contributes no tokens. Rows with duplicate or null ids are ordered by size, and are interchangeable
    if their sizes also match.
    """
    size = col("size")
    source = column(source_column).alias("source")
    sort_hash = shiftrightunsigned(
        xxhash64(lit(seed), column(id_column), _size(size_column)), 11
    )
    n_ranges = ceil(col("documents") / greatest(lit(range_rows), sqrt("documents")))
    plan = targets.select("source", "source_size", "target", n_ranges.alias("ranges"))
    hashed = lookup(
        wrap_rows(
            docs, source, _size(size_column).alias("size"), sort_hash.alias("draw")
        ),
        plan,
        "source",
    )
    bucketed = hashed.withColumn(
        "range", floor(col("draw") / 2.0**53 * coalesce("ranges", lit(1 << 20)))
    )

    def sum_preceding(partition_columns: list[str], order_column: str) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum(size).over(window))

    range_sizes = bucketed.groupBy("source", "range").agg(F.sum(size).alias("size"))
    range_starts = materialize(
        range_sizes.select(
            "source", "range", sum_preceding(["source"], "range").alias("start")
        )
    )
    with_offsets = lookup(bucketed, range_starts, ["source", "range"]).withColumn(
        "offset", col("start") + sum_preceding(["range", "source"], "draw")
    )

    budget = zeroifnull(F.round("target").cast("long"))
    remainder = zeroifnull(try_mod(budget, "source_size"))
    full_epochs = zeroifnull(try_divide(budget - remainder, "source_size").cast("long"))
    allocated = full_epochs * size + greatest(
        lit(0), least(size, remainder - col("offset"))
    )
    return unwrap_rows(
        with_offsets,
        {name: col(name) for name in ("source_size", "target", "offset")}
        | {"taken": allocated},
    )


def repeat_documents(
    allocations: DataFrame, size_column: str = "size", text_column: str = "text"
) -> DataFrame:
    """Explode each document into one row per zero-based ``epoch`` it is sampled in. Sizes must be word counts.

    In each source, the document that crosses the budget is truncated to its leading words in its last epoch.
    Documents with no allocated tokens, such as those with no words, are dropped.
    """
    rows = wrap_rows(
        allocations, _size(size_column).alias("size"), col("taken")
    ).filter("taken > 0")
    last_epoch = floor((col("taken") - 1) / col("size")).cast("int")
    rows = rows.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    text = col("row")[text_column]
    word_budget = col("taken") - col("epoch") * col("size")
    truncated_text = concat_ws(
        "",
        F.slice(
            split(text, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"),
            1,
            word_budget.cast("int"),
        ),
    )
    updated_row = col("row").withField(
        f"`{text_column}`",
        when(word_budget < col("size"), truncated_text).otherwise(text),
    )
    return unwrap_rows(rows.withColumn("row", updated_row), {"epoch": col("epoch")})
