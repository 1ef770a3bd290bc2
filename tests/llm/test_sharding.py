"""Tests for shard assignment and the balance and stability of the shard lookup table."""

from collections import Counter

import pytest

from loadwarden.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm import plain
from tests.llm.plain import documents
from tests.support import get_physical_plan


def test_slot_counts_differ_by_at_most_one():
    assert set(Counter(build_lookup_table(100, 10_007)).values()) == {100, 101}


def test_slot_allocation_follows_weights_and_ignores_shard_order():
    assert Counter(build_lookup_table({"a": 1, "b": 3}, 4001)) == {"a": 1001, "b": 3000}
    assert build_lookup_table(["x", "y", "z"], 101) == build_lookup_table(
        ["z", "x", "y"], 101
    )


def test_removing_a_shard_reassigns_few_slots_between_remaining_shards():
    shard_names = [f"node-{index}" for index in range(50)]
    assignments = zip(
        build_lookup_table(shard_names),
        build_lookup_table(shard_names[:20] + shard_names[21:]),
    )
    assert (
        sum(before not in (after, shard_names[20]) for before, after in assignments)
        < 0.01 * 65_537
    )


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(4, 100), (0, 101), (200, 101), (["a", "a"], 101), ({"a": 0}, 101)],
)
def test_invalid_lookup_table_config_is_rejected(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_shard_assignment_follows_lookup_table_without_a_shuffle(spark):
    rows = [(index % 900, "text") for index in range(1000)] + [
        (None, None),
        (None, ""),
        (5, "long " * 100_000),
    ]
    sharded = assign_shards(
        plain.with_conflicting_columns(documents(spark, rows)).selectExpr(
            "*", "'old' AS shard"
        ),
        4,
    )
    lookup_table = build_lookup_table(4)
    result = sharded.collect()
    assert len(result) == len(rows) and all(
        row.shard == lookup_table[row.slot] for row in result
    )
    assert len({(row.doc_id, row.shard) for row in result}) == 901
    assert min(Counter(row.shard for row in result).values()) > 200
    assert "hashpartitioning" not in get_physical_plan(
        sharded
    ) and plain.preserves_conflicting_columns(sharded)


def test_each_shard_is_written_to_its_own_partition_directory(spark, tmp_path):
    sharded = assign_shards(
        documents(spark, ["text"] * 50), ["east", "west"], slots=211
    )
    counts = dict(write_shards(sharded, str(tmp_path / "shards")).collect())
    assert counts == Counter(row.shard for row in sharded.collect())
    assert (
        spark.read.parquet(str(tmp_path / "shards" / "shard=east")).count()
        == counts["east"]
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4, slots=101).collect() == []
