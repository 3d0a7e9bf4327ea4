"""Exact top-k inner product search with term-at-a-time scoring.

A ``vector`` is an array of (``term``, ``weight``) structs. Queries and candidates are partitioned
into blocks, and each pair of query and candidate blocks (a tile) is scored in a task. The task
scales each term's postings by the query weights and scatter-adds them into a dense score matrix.
Each tile's top k are selected with ``np.partition``, and Spark merges these partial results.
Neither side is broadcast, so both can be arbitrarily large.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from textscreen.llm.ragged import run_starts

# Sized so that a batch's score accumulator should fit in the CPU cache.
SCORES_PER_BATCH = 1 << 17
# A posting list covering at least this fraction of a block is faster to add as a dense row.
DENSITY_THRESHOLD = 0.125


def sparse_vector(values: Column) -> Column:
    """Convert a dense array to a sparse vector, using the indices of non-zero entries as terms."""
    entries = transform(
        values, lambda value, index: struct(index.alias("term"), value.alias("weight"))
    )
    return F.filter(entries, lambda entry: ~entry["weight"].eqNullSafe(0))


def is_finite(value: Column) -> Column:
    """Return whether a number is not null, NaN or infinite."""
    return coalesce(F.abs(value.cast("double")) < math.inf, lit(False))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    query_block: int = 1024,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query, breaking ties by lowest id.

    Both inputs need ``vec_id`` and ``vector``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Integer weights give exact integer scores, or raise an error if the
    scores could overflow 64 bits. Rows with a null id, vector or term, or a non-finite weight, are
    dropped. Empty vectors score 0, repeated terms are summed, and rows are deduplicated by id.
    """
    weight_dfs = [df.select(col("vector")[0]["weight"]) for df in (queries, candidates)]
    is_integral = all(
        isinstance(df.schema[0].dataType, IntegralType) for df in weight_dfs
    )
    score_type = "BIGINT" if is_integral else "DOUBLE"
    n_query_blocks = max(1, math.ceil(queries.count() / query_block))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block))

    def group_by_tile(
        df: DataFrame, axis: tuple[int, int], other_axis: tuple[int, int]
    ) -> GroupedData:
        """Replicate rows to their tiles and group by tile. Each axis is (block count, stride)."""
        first_tile = pmod(F.hash("vec_id"), lit(axis[0])) * axis[1]
        tiles = sequence(
            first_tile,
            first_tile + (other_axis[0] - 1) * other_axis[1],
            lit(other_axis[1]),
        )
        return (
            _prepare_vectors(df, score_type)
            .withColumn("tile", explode(tiles))
            .groupBy("tile")
        )

    query_axis = (n_query_blocks, n_candidate_blocks)
    candidate_axis = (n_candidate_blocks, 1)
    tile_top_k = (
        group_by_tile(queries, query_axis, candidate_axis)
        .cogroup(group_by_tile(candidates, candidate_axis, query_axis))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k + skip_own_id),
            f"query_id BIGINT, vec_id BIGINT, score {score_type}",
        )
    )
    if skip_own_id:
        tile_top_k = tile_top_k.where(col("query_id") != col("vec_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def _prepare_vectors(df: DataFrame, weight_type: str) -> DataFrame:
    def cast_entry(entry: Column) -> Column:
        term = entry["term"].cast("long")
        weight = entry["weight"].cast(weight_type)
        return struct(term.alias("term"), weight.alias("weight"))

    is_valid = forall(
        "vector", lambda entry: entry["term"].isNotNull() & is_finite(entry["weight"])
    )
    return df.where(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long").alias("vec_id"),
        transform("vector", cast_entry).alias("vector"),
        xxhash64("vector").alias("content"),
    )


class _Postings:
    """Inverted index of a block, mapping each term to its row indices and weights."""

    def __init__(self, vectors: pa.ListArray, dtype: type):
        terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        rows = pc.list_parent_indices(vectors).to_numpy()[order]
        entry_starts = run_starts(terms, rows)
        self._rows = rows[entry_starts]
        self._weights = np.add.reduceat(weights[order], entry_starts).astype(dtype)
        self._offsets = np.append(run_starts(terms[entry_starts]), len(entry_starts))
        self._n_rows, self._dense = len(vectors), {}
        self.terms = terms[entry_starts][self._offsets[:-1]]

    def of(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting list of ``terms[term_index]`` as row indices and weights."""
        entries = slice(self._offsets[term_index], self._offsets[term_index + 1])
        return self._rows[entries], self._weights[entries]

    def longest(self) -> float:
        """Return the maximum L2 norm of any row, with a lower bound of 1."""
        return math.sqrt(
            np.bincount(self._rows, np.square(self._weights)).max(initial=1)
        )

    def scatter(
        self,
        term_index: int,
        scores: np.ndarray,
        rows: np.ndarray,
        query_weights: np.ndarray,
    ) -> None:
        """Add a posting list to the given rows of ``scores``, scaled by each row's query weight."""
        columns, weights = self.of(term_index)
        if len(columns) < DENSITY_THRESHOLD * self._n_rows:
            scores[np.ix_(rows, columns)] += np.outer(query_weights, weights)
            return
        if term_index not in self._dense:
            self._dense[term_index] = np.zeros(self._n_rows, weights.dtype)
            self._dense[term_index][columns] = weights
        scores[rows] += np.outer(query_weights, self._dense[term_index])


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids, query_vectors = _deduplicate_by_id(queries)
    ids, vectors = _deduplicate_by_id(candidates)
    score_type = vectors.type.value_type["weight"].type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not len(ids) or not len(query_ids):
        return schema.empty_table()
    dtype = _accumulator_type(query_vectors, vectors)
    index = _Postings(vectors, dtype)
    batch_size = math.ceil(SCORES_PER_BATCH / len(ids))
    results = []
    for start in range(0, len(query_ids), batch_size):
        batch = query_vectors[start : start + batch_size]
        query_postings = _Postings(batch, dtype)
        scores = np.zeros((len(batch), len(ids)), dtype)
        positions = np.searchsorted(index.terms, query_postings.terms)
        is_indexed = positions < np.searchsorted(
            index.terms, query_postings.terms, "right"
        )
        for term_index in np.flatnonzero(is_indexed):
            index.scatter(positions[term_index], scores, *query_postings.of(term_index))
        rows, columns = np.nonzero(_top_k_mask(scores, min(k, len(ids))))
        top_matches = [query_ids[start + rows], ids[columns], scores[rows, columns]]
        results.append(pa.record_batch(top_matches, schema=schema))
    return pa.Table.from_batches(results)


def _deduplicate_by_id(block: pa.Table) -> tuple[np.ndarray, pa.ListArray]:
    block = block.sort_by([("vec_id", "ascending"), ("content", "ascending")])
    block = block.take(run_starts(block["vec_id"].to_numpy()))
    return block["vec_id"].to_numpy(), block["vector"].combine_chunks()


def _accumulator_type(queries: pa.ListArray, candidates: pa.ListArray) -> type:
    """Return the narrowest integer dtype that fits every partial sum, or float64 for floats."""
    if pa.types.is_floating(queries.type.value_type["weight"].type):
        return np.float64
    bound = (
        1.000001
        * _Postings(queries, float).longest()
        * _Postings(candidates, float).longest()
    )
    if bound >= 2**63:
        raise OverflowError(
            "The scores may not fit in 64 bits; give the weights as doubles."
        )
    return np.int32 if bound < 2**31 else np.int64


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
