"""Helpers for building small test tables and comparing job output with expected rows."""

import inspect
import os
import re
import uuid
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from loadwarden.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(19,4)": pa.decimal128(19, 4),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPE_NAMES = {
    "BLOB": "binary",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    columns = re.findall(r"(\w+) (\w+(?:\(.*?\))?)", SCHEMAS[name])
    return pa.Table.from_pylist(
        rows, pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def make_dataframe(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(rows, SCHEMAS[name])


def write_tables(folder, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in a data directory."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df) -> float:
    """Collect a DataFrame and return the total number of rows shuffled, to three significant digits."""
    df.collect()
    return sum(get_shuffle_row_counts(df))


def get_shuffle_row_counts(collected_df) -> list[float]:
    """Return the row count of each shuffle in an already collected DataFrame, to three significant digits."""
    with redirect_stdout(StringIO()) as plan:
        collected_df.explain("formatted")
    return list(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def track_write_shuffles(monkeypatch) -> list[float]:
    """Return a list that accumulates ``get_shuffle_row_counts`` for each Parquet write."""
    original_write = DataFrameWriter.parquet
    counts = []

    def tracked_write(writer, *args, **kwargs):
        writer._df.collect()
        counts.extend(get_shuffle_row_counts(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", tracked_write)
    return counts


def track_iteration_shuffles(monkeypatch, module) -> list[float]:
    """Return a list that accumulates ``count_shuffled_rows`` for each iteration of a module's ``gather`` loops."""
    original_gather, counts = module.gather, []

    def track(df):
        counts.append(count_shuffled_rows(df))
        return df

    monkeypatch.setattr(
        module,
        "gather",
        lambda initial, step: original_gather(
            initial, lambda *state: track(step(*state))
        ),
    )
    return counts


def get_sql_path(job) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    if extra or missing:
        raise AssertionError(
            f"{extra.total()} extra rows, such as {list(extra)[:3]}; "
            f"{missing.total()} missing rows, such as {list(missing)[:3]}"
        )


def assert_matches_sql(job, result_df, data_dir: str) -> int:
    """Assert that a job's result matches its reference SQL and return the row count.

    Row order is checked only if the last line of the SQL starts with ORDER BY.
    """
    sql = get_sql_path(job).read_text(encoding="utf-8")
    expected_dtypes, expected = run_sql(sql, data_dir)
    actual = list(map(tuple, result_df.collect()))
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(actual, expected)
    if sql.splitlines()[-1].startswith("ORDER BY"):
        assert actual == expected
    return len(actual)
