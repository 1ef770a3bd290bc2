"""Test the corpus jobs on sample tables against SQL, reference implementations or held-out labels."""

import hashlib
import html
import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadwarden.llm import jobs
from tests.llm import plain
from tests.support import assert_matches_sql, assert_same_rows


def read_sorted_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return sorted(zip(*arrow_table.to_pydict().values()))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return tuple(zip(*read_sorted_rows(sample_dir, "documents", "doc_id", "text")))


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    line = "A line that is just long enough to count"
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        *[f" {line}\r\n{line.upper()}\n{'é' * 10}"] * 6,
    ]
    vectors = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [math.inf, 0.0],
        [0.25, 0.0],
        [0.2501, 0.0],
        [math.nan, 1.0],
    ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "pages": {"page_id": range(len(texts), 0, -1), "url": texts, "html": texts},
        "embeddings": {"vec_id": range(0, 25 * len(vectors), 25), "embedding": vectors},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    "job", [jobs.embedding_neighbours, jobs.archived_pages, jobs.common_lines]
)
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches_sql(job, job(spark, data_dir), data_dir) > 0


def test_document_shards(spark, sample_dir, corpus):
    rows = jobs.document_shards(spark, sample_dir).collect()
    assert (
        sorted(row.doc_id for row in rows) == list(corpus[0])
        and len({row.shard for row in rows}) > 400
    )


def test_repeated_passages(spark, sample_dir, corpus):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        )
        for doc_id, text, (spans, deduplicated) in zip(
            *corpus, plain.remove_repeated_spans(corpus[1], 400)
        )
    ]
    assert_same_rows(jobs.repeated_passages(spark, sample_dir), expected)


def test_source_mix(spark, sample_dir, corpus):
    rows = sorted(jobs.source_mix(spark, sample_dir).collect())
    sampled_words = Counter()
    assert [row.size for row in rows] == [
        len(plain.tokenize_on_whitespace(text)) for text in corpus[1]
    ]
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
        assert 0 <= row.taken <= 3 * row.size
    assert all(
        abs(num_words - target) <= 0.5
        for (_, target), num_words in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )


def test_benchmark_contamination(spark, sample_dir, corpus):
    reference = plain.compute_contamination(
        corpus[1], read_sorted_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            num_words,
            num_hits,
            len(items),
            sha256(",".join(sorted(map(str, items))).encode()),
            num_hits > 0,
        )
        for doc_id, (num_words, num_hits, items) in zip(corpus[0], reference)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        jobs.benchmark_contamination(spark, sample_dir).drop("longest_match"), expected
    )


def test_page_texts(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_sorted_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(
        jobs.page_texts(spark, sample_dir).select("page_id", "url", "text", "n_chars"),
        expected,
    )


def test_quality_scores_on_held_out_labels(spark, sample_dir):
    labels = dict(read_sorted_rows(sample_dir, "labels", "doc_id", "quality"))
    holdout = [
        row
        for row in jobs.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    errors = sum(row.predicted != labels[row.doc_id] for row in holdout)
    baseline_errors = sum(labels[row.doc_id] == 0 for row in holdout)
    assert errors <= 0.08 * len(holdout) and errors < 0.6 * baseline_errors


def test_near_duplicate_groups(spark, sample_dir, corpus):
    ids, texts = corpus
    expected = [
        (ids[index], size, ids[root])
        for index, size, root in plain.expected_near_duplicate_rows(texts)
    ]
    assert_same_rows(jobs.near_duplicate_groups(spark, sample_dir), expected)
