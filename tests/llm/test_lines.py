"""Test removal of lines that are common across documents."""

from loadwarden.llm.lines import drop_common_lines
from tests.llm import plain
from tests.llm.plain import documents
from tests.support import assert_same_rows


def cleaned(spark, rows, **options):
    result_df = drop_common_lines(
        documents(spark, rows), min_documents=3, min_chars=4, **options
    )
    return result_df.select("doc_id", "n_lines", "n_dropped", "kept_text")


def test_keeps_common_line_only_in_last_document(spark):
    rows = [
        "menu\nfirst\n\nmenu",
        "\x0b MENU\r\nabc\n",
        "abc\nMenu \nMenu",
        "abc\ntwice\ntwice",
        "twice",
        None,
        "",
    ]
    expected = [
        (0, 4, 2, "first\n"),
        (1, 3, 1, "abc\n"),
        (2, 3, 0, rows[2]),
        (3, 3, 0, rows[3]),
        (4, 1, 0, "twice"),
    ]
    assert_same_rows(cleaned(spark, rows), [*expected, (5, 1, 0, ""), (6, 1, 0, "")])


def test_case_folding_is_ascii_only_and_length_counts_characters(spark):
    rows = ["ÉCOLE\nété\ncafé", "École\nété\nCAFé", "école\nété\nCafé"]
    expected = [
        (0, 3, 1, "ÉCOLE\nété"),
        (1, 3, 1, "École\nété"),
        (2, 3, 1, "école\nété"),
    ]
    assert_same_rows(cleaned(spark, rows, keep_last=False), expected)


def test_rows_with_same_id_count_as_one_document(spark):
    rows = [
        (1, "rare\nmenu"),
        (1, "rare\nmenu"),
        (1, "rare"),
        (None, "menu\nx"),
        (None, "y\nmenu"),
        (2, "menu"),
    ]
    expected = [(1, 2, 1, "rare")] * 2 + [
        (1, 1, 0, "rare"),
        (None, 2, 1, "x"),
        (None, 2, 1, "y"),
        (2, 1, 0, "menu"),
    ]
    assert_same_rows(cleaned(spark, rows), expected)


def test_preserves_line_order_in_long_document(spark):
    unique_lines = [str(i) for i in range(50_000)]
    row = (
        cleaned(spark, ["\nmenu\n".join(unique_lines), "menu", "menu"])
        .filter("doc_id = 0")
        .first()
    )
    assert (row.n_dropped, row.kept_text) == (49_999, "\n".join(unique_lines))


def test_preserves_extra_columns_and_handles_empty_input(spark):
    assert plain.preserves_conflicting_columns(
        drop_common_lines(plain.with_conflicting_columns(documents(spark, ["text"])))
    )
    assert cleaned(spark, []).collect() == []
