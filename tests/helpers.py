"""Test helpers for reading tables without Spark and comparing results."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from textscreen.sources.tables import SCHEMAS, table_path


def records(data_dir, table):
    """Read a table's rows as dictionaries."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def load_valid_records(data_dir):
    rows = records(data_dir, "corpus")
    return [row for row in rows if row["text"] is not None and row["label"] in (0, 1)]


def load_distinct_messages(data_dir):
    """Return inbox messages with non-null text, deduplicated by ``message_id``."""
    rows = records(data_dir, "inbox")
    return list(
        {row["message_id"]: row for row in rows if row["text"] is not None}.values()
    )


def run_sql(query, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(query))


def to_sorted_tuples(result):
    """Convert a DataFrame, Arrow table or list to sorted tuples, with timestamps as naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = [row.values() for row in result.to_pylist()]
    return sorted((tuple(map(_normalise_value, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(*pair, tolerance) for pair in pairs
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, query, data_dir):
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def compute_f1(rows):
    """Compute the scam-class F1 score from rows with a label and a prediction."""
    true_positives = sum(row["label"] * row["prediction"] for row in rows)
    return 2 * true_positives / sum(row["label"] + row["prediction"] for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df):
    """Execute a query and return the partition sizes, in bytes, of each of its shuffles."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffle_bytes = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage":
            shuffle_bytes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_bytes


def assert_no_shuffle_skew(df, skew_factor=1.25):
    """Assert that all partitions are under ``skew_factor`` times the largest shuffle's mean."""
    shuffle_bytes = measure_shuffle_bytes(df)
    assert max(map(max, shuffle_bytes)) < skew_factor * max(map(sum, shuffle_bytes)) / 8


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
