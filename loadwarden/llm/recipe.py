"""Settings and helpers shared by the corpus jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, when

from loadwarden.llm.mixing import (
    repeat_documents,
    compute_source_sizes,
    compute_source_targets,
    allocate_token_budgets,
    weigh_in_turn,
    word_count,
)
from loadwarden.llm.quality import QualityModel, fit_quality_model
from loadwarden.llm.rows import wrap_rows, unwrap_rows
from loadwarden.sources import read_table

NUM_SHARDS = 512
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def is_held_out() -> Column:
    """Return a predicate for the third of ``doc_id`` values whose labels are held out for testing."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the documents and labels in ``data_dir``, excluding held-out labels."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels_df)


def plan_mix(doc_sizes_df: DataFrame, seed: int = 0) -> DataFrame:
    """Allocate per-document token budgets for a corpus-sized mix. Requires ``doc_id``, ``source`` and ``size``."""
    targets = compute_source_targets(
        weigh_in_turn(compute_source_sizes(doc_sizes_df), SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
    )
    return allocate_token_budgets(doc_sizes_df, targets, seed)


def build_mixed_documents(docs_df: DataFrame, seed: int = 0) -> DataFrame:
    """Apply ``plan_mix`` using word counts and return the mixed documents with the columns of ``docs_df``.

    ``n_chars`` is recomputed for truncated documents. Documents with null text or no words are dropped.
    """
    # Keep the text outside the row struct so that it is shuffled only once.
    wrapped_df = wrap_rows(
        docs_df, col("doc_id"), col("source"), col("text"), word_count().alias("size")
    )
    mixed_df = repeat_documents(
        plan_mix(
            wrapped_df.withColumn("row", col("row").withField("text", lit(""))), seed
        )
    )
    row_struct = col("row").withField("text", col("text"))
    if "n_chars" in docs_df.columns:
        is_truncated = col("taken") < (col("epoch") + 1) * col("size")
        row_struct = row_struct.withField(
            "n_chars", when(is_truncated, length("text")).otherwise(col("row.n_chars"))
        )
    return unwrap_rows(mixed_df.withColumn("row", row_struct))
