"""Tests for source mixing: per-source targets, exact token budgets and epoch repetition."""

from collections import Counter
from itertools import accumulate

import pytest

from loadwarden.llm.mixing import (
    repeat_documents,
    compute_source_sizes,
    compute_source_targets,
    allocate_token_budgets,
    weigh_in_turn,
    word_count,
)
from tests.llm import plain
from tests.support import assert_same_rows, get_physical_plan

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def collect_source_targets(spark, sources, **options):
    sources_df = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    return {
        row.source: row.target
        for row in compute_source_targets(sources_df, **options).collect()
    }


def sample_mixture(docs, weights, **options):
    return allocate_token_budgets(
        docs,
        compute_source_targets(weigh_in_turn(compute_source_sizes(docs), weights)),
        **options,
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = spark.createDataFrame(
        [(name,) for name in [None, "b", "😀", "B", "～", "a10", "a2", ""]], ["source"]
    )
    expected = zip(["", "B", "a10", "a2", "b", "～", "😀", None], [5, 2, 1] * 3)
    assert_same_rows(weigh_in_turn(sources, [5, 2, 1]), expected)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Source a hits its cap in the first round, and the redistributed excess then caps source b.
    sources = [("a", 10, 5.0), ("b", 100, 2.0), ("c", 890, 1.0), ("empty", 0, 5.0)]
    assert collect_source_targets(spark, sources) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "empty": 0,
    }
    assert collect_source_targets(spark, sources, total=10**6) == {
        "a": 30,
        "b": 300,
        "c": 2670,
        "empty": 0,
    }
    assert collect_source_targets(
        spark, [("a", 50, 3.0), ("b", 50, 1.0), ("c", 9, None)], total=40
    ) == {"a": 30, "b": 10, "c": 0}


def test_source_budgets_are_exact_regardless_of_range_partitioning(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 else [None, "cold"][doc_id % 2], doc_id % 17)
        for doc_id in range(900)
    ]
    docs = spark.createDataFrame(
        [*rows, *rows[:9], (None, "hot", 40), (None, "hot", None), (1, "cold", -4)],
        SIZED_DOCS_SCHEMA,
    )
    result = sample_mixture(docs, [5, 2, 1], range_rows=10)
    assert_same_rows(
        result, sample_mixture(docs.repartition(3), [5, 2, 1], range_rows=10**6)
    )
    assert "Python" not in get_physical_plan(result)
    sorted_rows = result.filter("size > 0").orderBy("offset").collect()
    for source in ("hot", "cold", None):
        source_rows = [row for row in sorted_rows if row.source == source]
        assert [row.offset for row in source_rows] == [
            0,
            *accumulate(row.size for row in source_rows[:-1]),
        ]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=0.5
        )
        epochs = [row.taken / row.size for row in source_rows]
        assert epochs == sorted(epochs, reverse=True) and epochs[0] <= min(
            3, epochs[-1] + 1
        )
        assert sum(not epoch_count.is_integer() for epoch_count in epochs) <= 1


def test_seed_changes_which_documents_are_sampled(spark):
    docs = spark.createDataFrame(
        [(doc_id, "ab"[doc_id % 2], 1) for doc_id in range(100)], SIZED_DOCS_SCHEMA
    )
    first_ids, second_ids = (
        {
            row.doc_id
            for row in sample_mixture(docs, [3, 1], seed=seed).collect()
            if row.taken
        }
        for seed in (0, 1)
    )
    assert len(first_ids) == len(second_ids) == 75 and first_ids != second_ids


def test_documents_repeat_per_epoch_and_last_copy_is_truncated(spark):
    long_text = "w " * 100_000
    rows = [
        (1, " one\ttwo\n\nthree ", 8),
        (2, "left out", 0),
        (3, None, 0),
        (4, "", 0),
        (5, long_text, 99_999),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, taken long"
    ).withColumn("size", word_count())
    assert [row.size for row in docs.collect()] == [3, 2, 0, 0, 100_000]
    expected = [
        (1, 0, rows[0][1]),
        (1, 1, rows[0][1]),
        (1, 2, " one\ttwo"),
        (5, 0, long_text[:-3]),
    ]
    assert_same_rows(repeat_documents(docs).select("doc_id", "epoch", "text"), expected)


def test_extra_columns_are_preserved_and_inputs_without_words_get_zero_budget(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, None)], SIZED_DOCS_SCHEMA)
    result = sample_mixture(plain.with_conflicting_columns(docs), [1])
    assert plain.preserves_conflicting_columns(result)
    assert Counter((row.target, row.taken) for row in result.collect()) == {(0, 0): 2}
    assert sample_mixture(docs.limit(0), [1]).collect() == []
