"""Tests for exact top-k search against a brute-force reference."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.helpers import to_sorted_tuples, get_physical_plan
from tests.llm.helpers import with_clashing_columns
from textscreen.llm import queries
from textscreen.llm.queries_sql import NEAREST_VECTORS
from textscreen.llm.search import top_k
from textscreen.operators.frames import create_literal_df
from textscreen.sources.tables import table_path


def vectors(spark, rows, weight_type="BIGINT"):
    schema = f"vec_id BIGINT, vector ARRAY<STRUCT<term: BIGINT, weight: {weight_type}>>"
    return with_clashing_columns(create_literal_df(spark, rows, schema))


def assert_equals_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "embeddings")).create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_VECTORS).fetchall()
    assert (
        to_sorted_tuples(queries.nearest_vectors(spark, data_dir))
        == to_sorted_tuples(expected)
        != []
    )


@pytest.mark.parametrize(
    ("weight", "unit"), [("BIGINT", 1), ("BIGINT", 10**7), ("DOUBLE", 0.25)]
)
def test_sparse_top_k_matches_brute_force_across_blocks(spark, weight, unit):
    rng = random.Random(5)
    terms = [0, 0, 0, 0, 0, 0, -1, 2**50, *range(1, 60)]

    def generate_vector():
        return [(term, rng.randint(-3, 3) * unit) for term in rng.choices(terms, k=5)]

    rows = [(n, generate_vector() if n % 3 else [(0, unit)]) for n in range(300)] + [
        (300, [])
    ]
    expected = []
    for query_id, query in rows[::10]:
        scores = Counter()
        for vec_id, vector in rows:
            scores[vec_id] = 0 * unit + sum(
                a * b for s, a in query for t, b in vector if s == t
            )
        expected += [
            (query_id, rank, *hit) for rank, hit in enumerate(scores.most_common(9), 1)
        ]
    input_dfs = vectors(spark, rows[::10] * 2, weight), vectors(spark, rows * 2, weight)
    result = top_k(*input_dfs, 9, query_block=20, candidate_block=150)
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)
    assert "Join" not in get_physical_plan(result)


def test_skips_invalid_rows_and_returns_no_results_for_empty_inputs(spark):
    rows = [(1, [(0, 2)]), (2, [(0, -3)])]
    rows += [(None, [(0, 9)]), (3, None), (4, [(None, 1)]), (5, [None])]
    df = vectors(spark, rows)
    empty_df = vectors(spark, [])
    assert to_sorted_tuples(top_k(df, df, 5, skip_own_id=True)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_k(df, empty_df, 5).isEmpty() and top_k(empty_df, df, 5).isEmpty()


def test_raises_on_int64_score_overflow(spark):
    df = vectors(spark, [(1, [(0, 2**40)])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(df, df, 1).collect()


def test_sample_embeddings_match_sql(spark, sample_dir):
    assert_equals_sql(spark, sample_dir)


def test_edge_case_embeddings_match_sql(spark, tmp_path):
    edge_cases = [
        None,
        [],
        [0.5],
        [0.5, None],
        [float("nan"), 1],
        [float("-inf"), 1],
        [-0.001, 0, 900],
    ]
    embeddings = pa.array((edge_cases + [[0.3, -0.2]] * 2) * 25, pa.list_(pa.float32()))
    table = pa.table(
        {"vec_id": range(-40, len(embeddings) - 40), "embedding": embeddings}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_equals_sql(spark, str(tmp_path))
