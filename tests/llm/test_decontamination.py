"""Test benchmark contamination detection against a brute-force n-gram lookup."""

import pytest

from loadwarden.llm.decontamination import find_benchmark_matches, remove_contaminated
from tests.llm import plain
from tests.llm.plain import documents, generate_text


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_matches_reference(spark, texts, items, window=10, **options):
    matches_df = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items), window, **options
    )
    rows = sorted(matches_df.collect())
    actual = [
        (row.n_words, row.n_hit, {match.item for match in row.matches}) for row in rows
    ]
    assert actual == plain.compute_contamination(texts, items, window)
    for row in rows:
        assert row.contaminated == (row.n_hit > 0)
        for start, end, item_id, item_start in row.matches:
            item_spans = [
                plain.bare_words(text)[item_start:][: end - start]
                for key, text in items
                if key == item_id
            ]
            assert plain.bare_words(row.text)[start:end] in item_spans


def test_reports_maximal_matches_with_offsets(spark):
    tokens = [f"q{i}" for i in range(30)]
    text = " ".join(
        ["before", *tokens[5:22], "between", *tokens[:9], "after", *tokens[18:]]
    ).upper()
    [row] = find_benchmark_matches(
        documents(spark, [text]), benchmark(spark, [(7, ", ".join(tokens))])
    ).collect()
    assert list(map(tuple, row.matches)) == [(1, 18, 7, 5), (29, 41, 7, 18)]
    assert (row.n_words, row.n_hit, row.longest_match) == (41, 29, 17)


def test_edge_case_documents_and_benchmark_items(spark):
    ten_words = "a b c d e f g h i j"
    long_text = generate_text(1, 3000)
    items = [
        (1, ten_words),
        (1, ten_words),
        (2, ten_words + " k"),
        (3, "Short one"),
        (4, None),
        (5, " ... "),
        (None, "École"),
    ]
    items += [(6, long_text), (7, "la " * 500), (7, "other text")]
    texts = [
        None,
        "",
        ten_words,
        "a b c d e",
        "f g h i j",
        "A_b,c.d e\nf g h i j k!",
        "a short one",
        "short",
    ]
    texts += [
        generate_text(2, 50_000) + " " + long_text + " " + ten_words,
        "la " * 2000,
        "la " * 9,
        "other text",
        "école",
        "École",
    ]
    assert_matches_reference(spark, texts, items)


@pytest.mark.parametrize(
    ("window", "options"), [(6, {}), (3, {"shard_bytes": 200, "benchmark_bytes": 400})]
)
def test_small_vocabulary_matches_reference_across_shard_sizes(spark, window, options):
    items = [
        (seed, generate_text(-seed, seed + 2, vocabulary=3)) for seed in range(1, 20)
    ]
    assert_matches_reference(
        spark,
        [generate_text(seed + 50, seed, vocabulary=4) for seed in range(80)],
        items,
        window,
        **options,
    )


def test_removes_only_contaminated_rows(spark):
    df = plain.with_conflicting_columns(
        documents(spark, [(1, "clean"), (1, "clean"), (None, None), (1, "the answer")])
    )
    clean_df = remove_contaminated(df, benchmark(spark, [(1, "Answer")]))
    assert (
        clean_df.columns == df.columns
        and clean_df.count() == 3
        and plain.preserves_conflicting_columns(clean_df)
    )


def test_empty_tables(spark):
    assert_matches_reference(spark, ["some words"], [])
    assert_matches_reference(spark, [], [(1, "some words")])
