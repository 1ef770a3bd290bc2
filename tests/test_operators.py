"""Test the generic operators against brute-force results and verify their handling of data skew."""

from collections import deque
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    last,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from loadwarden import scratch
from loadwarden.operators import graph
from loadwarden.operators.cosine import nearest_centres
from loadwarden.operators.graph import (
    compute_longest_weighted_paths,
    compute_longest_paths,
    shortest_paths,
)
from loadwarden.operators.joins import (
    make_fan_out_join,
    flag_matches,
    anti_join,
    lookup,
    semi_join,
    tiled_join,
    within_range,
)
from loadwarden.operators.layout import align_by_key
from loadwarden.operators.numbering import IdMapping
from loadwarden.operators.ordered import (
    GroupTotal,
    LastNonNull,
    RunningTotal,
    descending,
    with_preceding,
    with_row_number,
)
from loadwarden.operators.similarity import find_similar_sets
from loadwarden.session import temporary_settings
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    count_shuffled_rows,
    track_iteration_shuffles,
)

HIGH_PARALLELISM_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, row_count: int):
    key = when(col("id") % 3 == 0, None).otherwise(col("id") % 997)
    sparse = when(pmod(F.hash("id"), lit(500)) == 0, col("id"))
    return spark.range(0, row_count, 1, 16).select(
        "id", key.alias("key"), sparse.alias("sparse")
    )


def largest_task_share(df) -> float:
    counts = [
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(F.count(F.hash("*") % 2))
        .collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("group", [["key"], ["id"], []])
def test_with_preceding_matches_native_window_functions(spark, group):
    df = make_skewed_df(spark, 6000).withColumn("tied", col("id") % 2)
    window = (
        Window.partitionBy(*group)
        .orderBy("tied", desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*", zeroifnull(F.sum("sparse").over(window)), last("sparse", True).over(window)
    )
    expected_df = expected_df.select(
        "*", zeroifnull(F.sum("sparse").over(Window.partitionBy(*group)))
    )
    with temporary_settings(spark, HIGH_PARALLELISM_CONF):
        measures = {
            "total": RunningTotal(col("sparse")),
            "latest": LastNonNull(col("sparse")),
        }
        measures["whole"] = GroupTotal(col("sparse"))
        assert_same_rows(
            with_preceding(df, group, ["tied", descending("id")], **measures),
            expected_df,
        )


def test_row_number_distributes_skewed_group_despite_sort_key_ties(spark):
    with temporary_settings(spark, HIGH_PARALLELISM_CONF):
        assert (
            largest_task_share(
                with_row_number(
                    make_skewed_df(spark, 90_000), ["key"], [lit(0), "id"], "n"
                )
            )
            < 0.1
        )


def test_lookup_against_own_aggregate_uses_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    df = make_skewed_df(spark, 200_000)
    with temporary_settings(spark, HIGH_PARALLELISM_CONF | skew_join_conf):
        joined_df = lookup(
            df, df.groupBy("key").agg(F.max("id").alias("highest")), "key"
        )
        totals_df = joined_df.groupBy("key").agg(count_if(col("id") <= col("highest")))
        assert sum(count for _, count in totals_df.collect()) == 200_000
        assert "skew=true" in get_physical_plan(totals_df)


def test_membership_joins_ignore_right_side_duplicates_and_are_null_safe(spark):
    left_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], ["a.b"])
    right_df = spark.createDataFrame([(1,), (1,), (None,)], ["a.b"])
    assert_same_rows(semi_join(left_df, right_df, "a.b"), [(1,), (1,), (None,)])
    assert_same_rows(anti_join(left_df, right_df, "a.b"), [(2,)])
    assert_same_rows(
        flag_matches(left_df, right_df, "a.b", "found"),
        [(1, True), (1, True), (2, False), (None, True)],
    )


def test_semi_join_matches_int_and_bigint_keys(spark):
    int_df = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    bigint_df = spark.createDataFrame([(1,), (2**32 + 2,)], "id bigint")
    assert_same_rows(semi_join(int_df, bigint_df, "id"), [(1,)])
    assert_same_rows(semi_join(bigint_df, int_df, "id"), [(1,)])


def test_tiled_join_matches_inner_join_and_balances_partitions(spark):
    left_df = make_skewed_df(spark, 1500).select(
        coalesce("key", lit(-1)).alias("key"), col("id").alias("a")
    )
    right_df = left_df.filter("a < 900").toDF("key", "b")
    with temporary_settings(spark, HIGH_PARALLELISM_CONF):
        joined_df = tiled_join(left_df, right_df, "key", tile_rows=40)
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert largest_task_share(joined_df) < 0.1


def random_edges(seed: int) -> set[tuple[int, int]]:
    rng = Random(seed)
    forest = {
        (rng.randrange(max(0, node - 6), node), node)
        for node in range(1, 120)
        if rng.random() < 0.9
    }
    shortcuts = {tuple(sorted(rng.sample(range(120), 2))) for _ in range(15)}
    return (
        forest
        | shortcuts
        | {
            (110, 100),
            (100, 110),
            (115, 115),
            (200, 201),
            (201, 200),
            (201, 202),
            (202, 90),
        }
    )


def compute_shortest_distances(edges, start_nodes) -> dict[int, int]:
    distances = dict.fromkeys(start_nodes, 0)
    queue = deque(start_nodes)
    while queue:
        node = queue.popleft()
        for source, target in edges:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


@pytest.mark.parametrize("seed", range(2))
def test_longest_and_shortest_paths_match_brute_force(spark, seed):
    edges = random_edges(seed)
    nodes = {node for edge in edges for node in edge}
    depths = {}
    for _ in nodes:
        for node in nodes - depths.keys():
            sources = [source for source, target in edges if target == node]
            if all(source in depths for source in sources):
                depths[node] = max(
                    (depths[source] + 1 for source in sources), default=0
                )
    start_nodes = {"one": [0], "several": [3, 40, 41, 200]}

    edges_df = spark.createDataFrame(list(edges), "source int, target int")
    start_df = spark.createDataFrame(
        [(node, name) for name in start_nodes for node in start_nodes[name]],
        "node int, origin string",
    )
    assert_same_rows(
        compute_longest_paths(edges_df), [(node, depths.get(node)) for node in nodes]
    )
    assert_same_rows(
        shortest_paths(edges_df, start_df),
        [
            (node, name, hops)
            for name in start_nodes
            for node, hops in compute_shortest_distances(
                edges, start_nodes[name]
            ).items()
        ],
    )


def test_longest_paths_fully_traverses_deep_chain(spark):
    chain_df = spark.range(5000).select(
        col("id").alias("source"), (col("id") + 1).alias("target")
    )
    assert_same_rows(
        compute_longest_paths(chain_df), [(node, node) for node in range(5001)]
    )


def test_hub_connected_to_entire_chain_adds_no_iterations(spark, monkeypatch):
    original_store, store_calls = scratch._store, []
    monkeypatch.setattr(
        scratch, "_store", lambda *args: store_calls.append(1) or original_store(*args)
    )
    chain_df = spark.range(60).select(
        col("id").alias("source"), (col("id") + 1).alias("target")
    )
    depths_df = compute_longest_paths(
        chain_df.union(chain_df.withColumn("source", lit(-1)))
    )
    assert_same_rows(depths_df, [(-1, 0), *((node, node) for node in range(61))])
    assert len(store_calls) < 15


def test_finalized_edges_are_excluded_from_later_iterations(spark, monkeypatch):
    original_retire, edge_counts = graph.retire, []

    def retire_with_edge_counts(start, step, is_final):
        return original_retire(
            start,
            lambda edges_df: edge_counts.append(edges_df.count()) or step(edges_df),
            is_final,
        )

    monkeypatch.setattr(graph, "retire", retire_with_edge_counts)
    edges = [
        (node - offset, node, 3 * offset - 2)
        for node in range(2, 9)
        for offset in (1, 2)
    ]
    lengths_df = compute_longest_weighted_paths(
        spark.createDataFrame(edges, "source int, target int, length int")
    )
    assert_same_rows(lengths_df, enumerate([0, 0, 4, 5, 8, 9, 12, 13, 16]))
    assert (
        edge_counts == sorted(set(edge_counts), reverse=True) and edge_counts[-1] <= 2
    )


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    edges_df, frontier_df = (
        spark.range(3000).selectExpr("0 AS hub", f"id AS {name}")
        for name in ("target", "origin")
    )
    with temporary_settings(spark, HIGH_PARALLELISM_CONF):
        assert (
            largest_task_share(
                make_fan_out_join(edges_df, "hub", tile_rows=300)(frontier_df)
            )
            < 0.1
        )


def test_shortest_paths_finds_all_paths_through_hub(spark):
    edges_df = (
        spark.range(-3, 1200)
        .filter("id != 0")
        .selectExpr("least(id, 0) AS source", "greatest(id, 0) AS target")
    )
    edges_df = edges_df.union(edges_df.filter("source = 0").selectExpr("-9L", "target"))
    paths_df = shortest_paths(
        edges_df, spark.range(-3, 0).selectExpr("id AS node", "id AS origin")
    )
    assert_same_rows(paths_df.groupBy("hops").count(), [(0, 3), (1, 3), (2, 3 * 1199)])


def test_later_iterations_do_not_shuffle_previously_found_paths(spark, monkeypatch):
    fan_in_df = spark.range(100, 5100).selectExpr(
        "explode(array(-id, -id - 5000)) AS source", "id AS target"
    )
    chain_df = spark.range(1, 4).selectExpr(
        "explode(array(id - 1, -id)) AS source", "id AS target"
    )
    edges_df = fan_in_df.union(chain_df)
    shuffled_row_counts = track_iteration_shuffles(monkeypatch, graph)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        paths_df = shortest_paths(
            edges_df,
            edges_df.filter("source <= 0").selectExpr(
                "source AS node", "source AS origin"
            ),
        )
    assert_same_rows(
        paths_df.groupBy("hops").count(), [(0, 10_004), (1, 10_004), (2, 3), (3, 2)]
    )
    assert max(shuffled_row_counts) < 10


def test_fan_out_join_with_small_frontier_does_not_shuffle_unmatched_edges(
    spark, monkeypatch
):
    join_edges = make_fan_out_join(
        spark.range(3000).selectExpr("IF(id < 1000, 0, id) AS hub", "id AS target"),
        "hub",
        tile_rows=300,
    )
    original_store = scratch._store
    shuffled_row_counts = []
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, target: shuffled_row_counts.append(count_shuffled_rows(df))
        or original_store(df, target),
    )
    assert_same_rows(
        join_edges(spark.range(2000, 2002).toDF("hub")), [(2000, 2000), (2001, 2001)]
    )
    assert 0 < sum(shuffled_row_counts) < 10


def test_id_mapping_assigns_unique_ids_and_round_trips(spark):
    df = make_skewed_df(spark, 5000).select("id", col("key").cast("string"))
    with temporary_settings(spark, HIGH_PARALLELISM_CONF):
        id_mapping = IdMapping(df.select("key"))
    encoded_df = id_mapping.encode(df, "key")
    key_ids = {key_id for _, key_id in encoded_df.collect()}
    assert (
        len(key_ids) == 998
        and 0 <= min(key_ids)
        and max(key_ids) < id_mapping.limit < 3 * 998
    )
    assert_same_rows(id_mapping.decode(encoded_df, "key"), df)


def test_nearest_centres_matches_brute_force(spark):
    rng, vectors = Random(1), []
    for _ in range(150):
        terms = [
            min(rng.randrange(40), rng.randrange(40)) for _ in range(rng.randint(1, 6))
        ]
        weights = {term: rng.random() for term in terms}
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        vectors.append({term: weight / norm for term, weight in weights.items()})

    def find_similar(i: int, candidate_ids) -> list[tuple[float, int]]:
        similarities = (
            (sum(w * vectors[j].get(t, 0) for t, w in vectors[i].items()), j)
            for j in candidate_ids
        )
        return [
            (similarity, j)
            for similarity, j in similarities
            if similarity >= 0.6 and j != i
        ]

    centres = [i for i in range(150) if not find_similar(i, range(i, 150))]
    rows = [
        (i, i, term, weight)
        for i, vector in enumerate(vectors)
        for term, weight in vector.items()
    ]
    result_df = nearest_centres(
        spark.createDataFrame(rows, "vector int, rank int, term int, weight double"),
        0.6,
    )
    assert_same_rows(
        result_df,
        [
            (i, max(find_similar(i, centres))[1])
            for i in range(150)
            if find_similar(i, centres)
        ],
    )


def test_align_by_key_joins_and_sorts_with_single_shuffle(spark):
    old_df = make_skewed_df(spark, 3000).filter("id % 5 > 0")
    new_df = make_skewed_df(spark, 4000).filter("id % 7 > 0").drop("sparse")
    expected_df = old_df.select("id", struct("key", "sparse")).join(
        new_df.select("id", struct("key")), "id", "full"
    )
    with temporary_settings(spark, HIGH_PARALLELISM_CONF):
        aligned_df = align_by_key(["id"], old=old_df, new=new_df)
        assert get_physical_plan(aligned_df).count("Exchange") == 1
        assert aligned_df.collect() == expected_df.orderBy("id").collect()


def test_within_range_filter_is_pushed_down_to_scan(spark):
    log_df = scratch.materialize(spark.range(100))
    recent_df = log_df.filter(within_range("id", spark.range(90, 95)))
    assert "GreaterThanOrEqual(id,90), LessThanOrEqual(id,94)" in get_physical_plan(
        recent_df
    )
    assert "FileScan" not in get_physical_plan(
        log_df.filter(within_range("id", spark.range(0)))
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_find_similar_sets_matches_brute_force(spark, threshold):
    rng = Random(7)
    variants = set()
    for size in (1, 2, 3, 5, 9, 20, 55, 64, 70, 150):
        base_items = rng.sample(range(200), size)
        for _ in range(14):
            sampled_items = rng.sample(base_items, size - rng.randint(0, size // 4))
            variants.add(
                frozenset(
                    sampled_items
                    + rng.sample(range(200), rng.randint(0, size // 4 + 1))
                )
            )
    sets = list(variants)
    expected = [
        (a, b, similarity)
        for a, b in combinations(range(len(sets)), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    pairs_df = find_similar_sets(
        spark.createDataFrame(list(enumerate(map(list, sets))), ["set_id", "items"]),
        threshold,
    )
    assert len(expected) > 50
    assert_same_rows(
        pairs_df.select(
            least("set_a", "set_b"), greatest("set_a", "set_b"), "similarity"
        ),
        expected,
    )
