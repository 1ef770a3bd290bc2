"""Cluster error messages by text similarity to find common causes, without masking rules.

Tokens logged by many operations belong to a message template, while names and values are rare. Each error
is therefore encoded as a unit vector that gives common tokens more weight. Errors with the same top-weighted
tokens share a template (the ``wording`` column). Templates not similar to any more frequent one become cluster
centres, and each template is assigned to the nearest centre. A template with no match forms its own cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    log1p,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from loadwarden.functions.logs import ERROR, is_event
from loadwarden.operators.cosine import nearest_centres
from loadwarden.operators.joins import lookup
from loadwarden.scratch import condensed, materialize

# Combined L2 weight of all lines after the first, relative to one first-line token. Unrelated
# errors have similar stack traces, which must not outweigh the error message itself.
DETAIL_WEIGHT = 0.5
# Fraction of a vector's squared norm that its top-weighted tokens must cover to define the template.
CORE_SHARE = 0.75
# Minimum fraction of a cluster's errors that must contain a token for it to be a keyword.
KEYWORD_SHARE = 0.75


@condensed
def cluster_errors(messages: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Return one row per error with its ``cluster_id``, ``cluster_size`` and cluster ``keywords``.

    The cluster ID is the ID of its first error. Errors without text form one cluster. ``min_similarity``
    is the cosine similarity threshold for matching two templates. Any template can be a centre, however rare,
    and templates are compared on all their tokens.
    """
    tokens = materialize(_compute_word_weights(messages.filter(is_event(ERROR))))
    errors = tokens.filter(col("place") == 0).select(
        "event_message_id", "operation_id", "wording"
    )
    template_sizes = errors.groupBy("wording").agg(
        count("*").alias("size"), F.min("event_message_id").alias("first_id")
    )
    token_stats = tokens.groupBy("wording", "word").agg(
        F.sum("weight").alias("weight"),
        count("*").alias("uses"),
        F.sum("place").alias("places"),
    )
    template_vectors = materialize(
        lookup(token_stats, template_sizes, "wording").withColumn(
            "weight", col("weight").cast("double") / col("size")
        )
    )
    vector_entries = template_vectors.select(
        "wording", struct("size", "wording"), xxhash64("word"), "weight"
    )
    matches = nearest_centres(
        vector_entries.toDF("vector", "rank", "term", "weight"), min_similarity
    )
    assignments = materialize(
        lookup(
            template_vectors, matches.withColumnRenamed("vector", "wording"), "wording"
        ).withColumn("centre", coalesce("centre", "wording"))
    )
    return lookup(errors, _describe_clusters(assignments), "wording").drop("wording")


def _words(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(r"(?U)\S+"), 0))


def _to_decimal(weight: Column) -> Column:
    """Cast a weight to decimal so that sums are deterministic regardless of row order."""
    return weight.cast("decimal(7,6)")


def _compute_word_weights(errors: DataFrame) -> DataFrame:
    """Return each error's distinct tokens as rows with position (``place``), ``weight`` and template (``wording``)."""
    text = coalesce("message", lit(""))
    tokens = (
        errors.select(
            "event_message_id",
            "operation_id",
            _words(text).alias("words"),
            size(_words(regexp_extract(text, r"(?U)\S[^\r\n]*", 0))).alias(
                "in_first_line"
            ),
        )
        .withColumn("in_detail", size("words") - col("in_first_line"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .drop("words")
        .fillna({"place": 0, "word": ""})
    )
    operation_counts = tokens.groupBy("word").agg(
        count_distinct("operation_id").alias("operations")
    )
    position_weight = when(col("place") < col("in_first_line"), 1.0).otherwise(
        DETAIL_WEIGHT / sqrt(greatest("in_detail", lit(1)))
    )
    weighted_tokens = lookup(
        tokens, operation_counts.filter(col("operations") > 1), "word"
    ).withColumn("raw", position_weight * log1p(coalesce("operations", lit(1))))

    # Each window partition contains only the distinct tokens of one message.
    weight_window = Window.partitionBy("event_message_id").orderBy(desc("raw"), "word")
    message_window = weight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sq = col("raw") ** 2
    tokens_with_totals = weighted_tokens.withColumns(
        {
            "total": F.sum(weight_sq).over(message_window),
            "heavier": F.sum(weight_sq).over(weight_window) - weight_sq,
        }
    )
    core_token_hash = when(col("heavier") < CORE_SHARE * col("total"), xxhash64("word"))
    return tokens_with_totals.select(
        "event_message_id",
        "operation_id",
        "place",
        "word",
        _to_decimal(col("raw") / sqrt("total")).alias("weight"),
        bit_xor(core_token_hash).over(message_window).alias("wording"),
    )


def _describe_clusters(assignments: DataFrame) -> DataFrame:
    """Return the cluster ID, size and keywords for each template (``wording``)."""
    templates = assignments.select("wording", "centre", "size", "first_id").distinct()
    clusters = templates.groupBy("centre").agg(
        F.min("first_id").alias("cluster_id"), F.sum("size").alias("cluster_size")
    )
    token_stats = assignments.groupBy("centre", "word").agg(
        F.sum("uses").alias("uses"), (F.sum("places") / F.sum("uses")).alias("place")
    )
    # Each keyword occurs in most of a cluster's errors, so the collected list is about as long as a single message.
    keyword = when(
        col("uses") >= KEYWORD_SHARE * col("cluster_size"), struct("place", "word")
    )
    cluster_summaries = (
        lookup(token_stats, clusters, "centre")
        .groupBy("centre", "cluster_id", "cluster_size")
        .agg(
            array_join(sort_array(collect_list(keyword))["word"], " ").alias("keywords")
        )
    )
    return lookup(
        templates.select("wording", "centre"), cluster_summaries, "centre"
    ).drop("centre")
