"""Corpus jobs over the tables in a data directory. Each returns per-row results, with digests instead of long texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    floor,
    length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from loadwarden.llm.decontamination import find_benchmark_matches
from loadwarden.llm.extraction import extract_main_text
from loadwarden.llm.lines import drop_common_lines
from loadwarden.llm.mixing import word_count
from loadwarden.llm.near_duplicates import cluster_near_duplicates
from loadwarden.llm.neighbours import is_finite, nearest_neighbours
from loadwarden.llm.passages import remove_repeated_passages
from loadwarden.llm.quality import MIN_SCORE, score_quality
from loadwarden.llm.recipe import NUM_SHARDS, is_held_out, plan_mix, train_quality_model
from loadwarden.llm.sharding import assign_shards
from loadwarden.llm.warc import (
    get_quarantined_ranges,
    read_warc,
    resolve_revisits,
    write_warc,
)
from loadwarden.scratch import materialize, scratch_folder
from loadwarden.sources import read_table


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a lookup table slot and a shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), num_shards)


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Report how much of each document is removed as duplicate passages, with a digest of the remaining text."""
    cleaned = remove_repeated_passages(_texts(spark, data_dir), min_bytes)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find each query vector's top ``k`` neighbours by inner product, with components quantized to 1/256."""
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    neighbours = nearest_neighbours(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Report how many words are sampled from each document when source weights cycle through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return plan_mix(doc_sizes, seed).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offset"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, min_words: int = 10
) -> DataFrame:
    """Report how many words of each document match benchmark text verbatim, with a digest of the matched item ids."""
    matches_df = find_benchmark_matches(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), min_words
    )
    item_ids = sort_array(array_distinct(col("matches.item").cast("array<string>")))
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(concat_ws(",", item_ids), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_removed", "n_repeated"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on two thirds of the labels, holding out the rest for evaluation."""
    return score_quality(
        _texts(spark, data_dir), train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
        size("bad_lines").alias("n_bad_lines"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to temporary WARC files with deduplicated payloads, and list the records read back."""
    pages = read_table(spark, data_dir, "pages")
    scratch = scratch_folder(spark, "warc")
    try:
        write_warc(pages, f"{scratch.path}/pages")
        payload_columns = {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha2("payload", 256),
        }
        entries = read_warc(spark, f"{scratch.path}/pages").withColumns(payload_columns)
        entries = materialize(entries.drop("url", "fields", "http_head", "payload"))
    finally:
        scratch.remove()
    if corrupt_range := get_quarantined_ranges(entries).first():
        raise OSError(f"a new archive is damaged: {corrupt_range}")
    id_type = pages.schema["page_id"].dataType
    return resolve_revisits(entries, "page_id", *payload_columns).select(
        col("page_id").cast(id_type),
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(
            col("record_type") == "revisit", col("original.page_id").cast(id_type)
        ).alias("refers_to"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Map each document to the first document in its connected component of near-duplicates."""
    return cluster_near_duplicates(_texts(spark, data_dir), threshold)


def common_lines(
    spark: SparkSession, data_dir: str, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Report how many common lines are dropped from each document, with a digest of the remaining text."""
    cleaned = drop_common_lines(_texts(spark, data_dir), min_documents, min_chars)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
