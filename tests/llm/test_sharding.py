"""Tests for Hilbert curve indexing, shard balancing and file skipping."""

import zlib
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.helpers import to_sorted_tuples, assert_no_shuffle_skew, records
from tests.llm.helpers import with_clashing_columns
from textscreen.llm import queries
from textscreen.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    find_overlapping_runs,
    write_shards,
)
from textscreen.operators.frames import create_literal_df

EDGE_CASE_SCHEMA = "doc_id BIGINT, lang STRING, quality DOUBLE, day DATE, text STRING"
EDGE_CASE_DIMENSIONS = ("lang", "quality", "day")


def get_validated_shard_sizes(rows):
    """Assert that slots are contiguous and in curve order, then return the shard sizes."""
    rows, slots_by_shard = sorted(
        rows, key=lambda row: (row.shard, row.slot)
    ), defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    return list(map(len, slots_by_shard.values()))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(6400).selectExpr(
        "id AS doc_id", "id % 80 AS x", "exp(id div 80) AS y"
    )
    write_shards(
        assign_shards(df, ["x", "y"], 4, file_size=100), str(tmp_path), ["x", "y"]
    )
    assert len(find_overlapping_runs(spark, str(tmp_path), {})) == 64
    assert len(list(tmp_path.glob("rows/*/*/*.parquet"))) == 64
    for column, (low, high) in {"x": (21, 28), "y": (1.0, 1000.0)}.items():
        assert (
            len(find_overlapping_runs(spark, str(tmp_path), {column: (low, high)}))
            <= 12
        )
        actual_df = read_shards(spark, str(tmp_path), {column: (low, high)}).select(
            df.columns
        )
        assert to_sorted_tuples(actual_df) == to_sorted_tuples(
            df.where(df[column].between(low, high))
        )


def test_skewed_dimension_produces_balanced_shards(spark):
    columns = "id AS doc_id", "IF(id % 3 = 0, id, 0) AS x", "md5(string(id)) AS text"
    sharded_df = assign_shards(spark.range(30_001).selectExpr(*columns), ["x"], 8)
    assert_no_shuffle_skew(sharded_df)
    assert sorted(get_validated_shard_sizes(sharded_df.collect())) == [3750] * 7 + [
        3751
    ]


def test_clustered_large_rows_are_split_by_target_file_size(spark):
    length_expr = "CASE WHEN id < 400 THEN 1000 WHEN id % 2 = 0 THEN 10 END AS length"
    df = spark.range(4000).selectExpr("id AS doc_id", length_expr)
    sharded_rows = assign_shards(
        df, ["length"], 4, size="length", file_size=20_000
    ).collect()
    run_sizes = defaultdict(int)
    for row in sharded_rows:
        run_sizes[row.run] += row.length or 1
    assert get_validated_shard_sizes(sharded_rows) == [1000] * 4
    assert max(run_sizes.values()) <= 21_000 and len(run_sizes) <= 25


def test_preserves_nulls_and_duplicate_rows(spark):
    rows = [
        (None, None, None, None, None),
        (1, "", float("nan"), date(2024, 1, 1), ""),
        (2, "\U0001f600", float("-inf"), date(1, 1, 1), "long " * 400_000),
        (3, "\uffff", -0.0, None, "text"),
        *[(4, "en", 0.0, date(2024, 1, 1), "again")] * 3,
    ]
    df = with_clashing_columns(create_literal_df(spark, rows, EDGE_CASE_SCHEMA))
    sharded_rows = assign_shards(df, EDGE_CASE_DIMENSIONS, 16).collect()
    assert sorted(get_validated_shard_sizes(sharded_rows)) == [1] * 7
    assert Counter(row.text for row in sharded_rows) == Counter(row[-1] for row in rows)


@pytest.mark.parametrize("hot_id", ["1", "NULL"])
def test_heavily_duplicated_row_produces_balanced_shards(spark, hot_id):
    df = spark.range(30_001).selectExpr(f"IF(id % 3 = 1, {hot_id}, id) AS doc_id")
    df = df.selectExpr("*", "doc_id % 7 AS x", "md5(string(nvl(doc_id, 1))) AS text")
    sharded_df = assign_shards(df, ["x"], 8)
    assert sorted(get_validated_shard_sizes(sharded_df.collect())) == [3750] * 7 + [
        3751
    ]
    assert to_sorted_tuples(sharded_df.select(df.columns)) == to_sorted_tuples(df)


def test_empty_table_round_trips(spark, tmp_path):
    sharded_df = assign_shards(
        create_literal_df(spark, [], EDGE_CASE_SCHEMA), EDGE_CASE_DIMENSIONS, 3
    )
    write_shards(sharded_df, str(tmp_path), EDGE_CASE_DIMENSIONS)
    assert read_shards(spark, str(tmp_path), {"lang": ("a", "z")}).isEmpty()


def test_all_sample_documents_are_stored_in_balanced_shards(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    docs = records(sample_dir, "documents")
    shard_sizes = get_validated_shard_sizes(rows)
    assert len(shard_sizes) == 16 and max(shard_sizes) - min(shard_sizes) <= 1
    content_by_id = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in content_by_id.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
