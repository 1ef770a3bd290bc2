"""Parse table names, error signatures and load volumes from log messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    substring_index,
    try_element_at,
)

from loadwarden.functions.logs import ERROR, INFORMATION, is_event
from loadwarden.functions.names import extract_first_quoted_name, split_qualified_name
from loadwarden.functions.text import WHITESPACE, trim_whitespace
from loadwarden.functions.times import epoch_micros, is_since_week_start
from loadwarden.operators.joins import lookup
from loadwarden.operators.ordered import (
    LastNonNull,
    RunningTotal,
    descending,
    with_preceding,
)
from loadwarden.scratch import materialize

_LOAD_REPORT_PATTERN = (
    rf"\A[{WHITESPACE}]*+Wrote ([0-9]{{1,18}} rows to [^\r\n]+)\.[{WHITESPACE}]*+\z"
)


def extract_table_names(messages: DataFrame) -> DataFrame:
    """Split each message's first quoted name into unquoted parts, indexed from the right.

    Messages without a quoted name are dropped.
    """
    part_indexes = {
        "server_name": -4,
        "database_name": -3,
        "schema_name": -2,
        "object_name": -1,
    }
    return (
        messages.select(
            "event_message_id",
            explode(extract_first_quoted_name("message")).alias("quoted"),
        )
        .withColumn("parts", split_qualified_name("quoted"))
        .select(
            "event_message_id",
            size("parts").alias("part_count"),
            *(
                try_element_at("parts", lit(index)).alias(name)
                for name, index in part_indexes.items()
            ),
        )
    )


def error_signature(message: Column | str) -> Column:
    """Return a message's first line, masking bracketed and quoted spans with ``?`` and numbers with ``#``."""
    line = regexp_extract(trim_whitespace(message), r"\A[^\r\n]*", 0)
    line = regexp_replace(line, r"(?s)\A([^\[]*+)\[.*\]", "$1?")
    line = regexp_replace(line, r"(?s)'.*'", "?")
    return regexp_replace(line, "[0-9]+", "#")


def rank_error_signatures(
    messages: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Rank error signatures by the number of affected operations, flagging those first seen this week."""
    signatures = materialize(
        messages.filter(is_event(ERROR) & col("message").isNotNull())
        .groupBy(error_signature("message").alias("signature"))
        .agg(
            count("*").alias("messages"),
            count_distinct("operation_id").alias("operations"),
            F.min("message_time").alias("first_time"),
        )
    )
    rank_offsets = with_preceding(
        signatures.groupBy("operations").count(),
        [],
        [descending("operations")],
        ahead=RunningTotal(col("count")),
    )
    return lookup(signatures, rank_offsets, "operations").select(
        *signatures.columns,
        is_since_week_start("first_time", now or datetime.now()).alias("is_new"),
        (col("ahead") + 1).alias("signature_rank"),
    )


def parse_load_reports(messages: DataFrame) -> DataFrame:
    """Parse the table name and row count from messages matching ``Wrote <n> rows to <table>.``."""
    # Explode the match instead of filtering on it so the regex is evaluated once per message.
    report = explode(regexp_extract_all("message", lit(_LOAD_REPORT_PATTERN), 1))
    row_count = substring_index("report", " ", 1)
    table_name = substr("report", length(row_count) + len(" rows to ") + 1)
    return (
        messages.filter(is_event(INFORMATION))
        .select(
            "event_message_id", "operation_id", "message_time", report.alias("report")
        )
        .withColumns(
            {"table_name": lower(table_name), "rows_written": row_count.cast("long")}
        )
        .drop("report")
    )


def find_volume_drops(messages: DataFrame) -> DataFrame:
    """Return full loads that wrote fewer than half as many rows as the same table's previous load."""
    reports = with_preceding(
        materialize(parse_load_reports(messages)),
        ["table_name"],
        [epoch_micros("message_time"), "event_message_id"],
        previous_rows=LastNonNull(col("rows_written")),
    )
    return reports.filter(2 * col("rows_written") < col("previous_rows")).drop(
        "message_time"
    )
