"""End-to-end corpus pipeline tests on synthetic data with low-quality text, duplicates and benchmark contamination."""

from collections import Counter

import pytest

import corpus_pipeline
from loadwarden import scratch
from tests.llm import plain
from tests.llm.test_quality import junk, sentence, generate_multiline_text
from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "Which of the four moons was first seen from a ship at sea in winter."
CLEAN = range(90)
JUNK = range(100, 130)
COPIES = (200, 201)
LEAK = 300
WORDLESS = (400, 401)


def write_data_dir(spark, folder, texts: dict) -> str:
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    label_rows = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK)]
    tables = {
        "documents": plain.with_conflicting_columns(
            spark.createDataFrame(rows + rows[:1], DOCUMENT_SCHEMA)
        ),
        "labels": spark.createDataFrame(label_rows, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    texts = {
        doc_id: generate_multiline_text(sentence, doc_id, 12) for doc_id in CLEAN
    } | {doc_id: generate_multiline_text(junk, doc_id) for doc_id in JUNK}
    texts[2] = generate_multiline_text(sentence, 5000, 300)
    texts |= dict(zip(COPIES, (texts[5], texts[6] + " The end."))) | dict(
        zip(WORDLESS, (None, ""))
    )
    texts[LEAK] = f"{generate_multiline_text(sentence, LEAK)}\n{QUESTION}"
    return write_data_dir(spark, tmp_path_factory.mktemp("planted"), texts)


@pytest.fixture(scope="module")
def after(spark, planted_dir):
    """Return the output rows of each pipeline stage, keyed by stage name."""
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = scratch.materialize(stage(spark, docs, planted_dir))
        assert result.dtypes[: len(docs.dtypes)] == docs.dtypes and (
            name == "shard" or result.columns == docs.columns
        )
        assert plain.preserves_conflicting_columns(result)
        docs, results[name] = result, result.collect()
    return results


def test_each_filter_removes_exactly_its_target_documents(after):
    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in after.items()
    }
    assert ids_by_stage["filter_quality"] == [0, *CLEAN, *COPIES, LEAK]
    assert ids_by_stage["deduplicate"] == [*CLEAN, LEAK]
    assert ids_by_stage["decontaminate"] == [*CLEAN]
    assert ids_by_stage["shard"] == ids_by_stage["mix_sources"]


def test_mixing_preserves_total_word_count_and_matches_source_weights(after):
    total_words = sum(len(row.text.split()) for row in after["decontaminate"])
    words_by_source = Counter()
    for row in after["mix_sources"]:
        words_by_source[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text)
    assert words_by_source == pytest.approx(
        {"a": total_words * 5 / 8, "b": total_words * 2 / 8, None: total_words / 8},
        abs=0.5,
    )


def test_downstream_stages_accept_null_and_empty_text(spark, planted_dir):
    rows = [
        (1, None, None, None, None),
        (None, "", None, "a", 0),
        (2, "w", None, "a", None),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    counts = [
        stage(spark, docs, planted_dir).count()
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert counts == [3, 3, 1, 3]


def test_pipeline_survives_executor_loss_after_each_materialization(
    spark, planted_dir, after, monkeypatch
):
    original_store = scratch._store

    def store_with_executor_loss(*args):
        stored = original_store(*args)
        simulate_executor_loss(spark)
        return stored

    monkeypatch.setattr(scratch, "_store", store_with_executor_loss)
    assert_same_rows(corpus_pipeline.run(spark, planted_dir), after["shard"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, {})).collect() == []
    )
