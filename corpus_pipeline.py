"""Build a sharded training mix from raw documents: filter, deduplicate, decontaminate, mix, shard.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Every stage reads the full text regardless of length and preserves all input columns regardless of name. Only the last
stage adds columns. Nulls in columns a stage does not read have no effect, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loadwarden.llm.decontamination import remove_contaminated
from loadwarden.llm.near_duplicates import drop_near_duplicates
from loadwarden.llm.quality import filter_by_quality
from loadwarden.llm.recipe import NUM_SHARDS, build_mixed_documents, train_quality_model
from loadwarden.llm.sharding import assign_shards, write_shards
from loadwarden.scratch import condensed
from loadwarden.session import build_session
from loadwarden.sources import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    The 0.5 score threshold is inclusive. Null and empty texts are dropped. Duplicate rows get the same result.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Null ids sort last. Null and empty texts never match other documents and are kept. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words, truncating one document per source to fit.

    A null source is its own group. Null and empty texts have no words and are dropped. Duplicate rows count separately.
    """
    return build_mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, overwriting any existing columns with those names.

    No rows are dropped. Rows with the same id, including null, go to the same shard.
    """
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("filter_quality", filter_quality),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is kept as Parquet until the next is written."""

    @condensed
    def run_stages(stages: list) -> DataFrame:
        *upstream, (_, stage) = stages
        return stage(
            spark,
            (
                run_stages(upstream)
                if upstream
                else read_table(spark, sf_dir, "documents")
            ),
            sf_dir,
        )

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder, which gets one subfolder per shard"
    )
    options = parser.parse_args()
    write_shards(
        run(build_session(), options.data_dir), options.output_dir
    ).summary().show()
