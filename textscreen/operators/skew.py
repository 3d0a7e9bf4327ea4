"""Joins and group aggregations that handle heavily skewed keys."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from textscreen.operators.frames import (
    BROADCAST_ID_BYTES,
    get_broadcast_limit,
    get_task_count,
    unique_column_name,
)
from textscreen.sources.workspace import materialize

ROWS_PER_SALT = 256
# Salted keys hash to arbitrary tasks, so many salts per task are needed to balance the load.
SALTS_PER_TASK = 32
MIN_GROUP_SALTS = 256


class SaltedRows:
    """A DataFrame wrapper that salts hot keys to spread them across tasks in joins.

    For n tasks, up to n of the most frequent keys are salted. This bounds the key list in the query
    plan, and no key outside the top n has more rows than an average task. ``id_col`` distinguishes
    rows within a key. Pass ``counts``, with the key and its ``count``, to avoid recomputing them.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        id_col: Column | str,
        counts: DataFrame | None = None,
    ):
        self._key = key
        self._salt = unique_column_name(df, "salt")
        self._salts = _salt_count(
            df.groupBy(key).count() if counts is None else counts, key
        )
        self._rows = df.withColumn(self._salt, pmod(F.hash(id_col), self._salts))

    @property
    def is_frequent(self) -> Column:
        """Whether the row's key is a salted hot key."""
        return self._salts > 1

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join with a table that has few rows per key."""
        replicated = other.withColumn(
            self._salt, explode(sequence(lit(0), self._salts - 1))
        )
        return self._rows.join(replicated, [self._key, self._salt], how).drop(
            self._salt
        )


def _salt_count(counts: DataFrame, key: str) -> Column:
    """Return the number of salts for a row's key: a power of two, and 1 for most keys."""
    num_tasks = get_task_count(counts.sparkSession)
    hot_keys = (
        counts.where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(num_tasks)
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in hot_keys.select(xxhash64(key), "count").collect():
        min_salts = min(count // ROWS_PER_SALT, SALTS_PER_TASK * num_tasks)
        hashes_by_salt_count[1 << min_salts.bit_length()].append(f"{key_hash}L")
    salt_count_expr = lit(1)
    for num_salts, hashes in hashes_by_salt_count.items():
        matches_key = expr(f"xxhash64(`{key}`) IN ({', '.join(hashes)})")
        salt_count_expr = when(matches_key, num_salts).otherwise(salt_count_expr)
    return salt_count_expr


def split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by ``ids``, a materialized table of one numeric column.

    The ids are counted and, if within the limit, broadcast to avoid a shuffle. Otherwise hot ids
    are salted by input partition id, which also spreads duplicate rows across tasks.
    """
    (key,) = ids.columns
    if ids.count() * BROADCAST_ID_BYTES <= get_broadcast_limit(df.sparkSession):
        matched, unmatched = (
            df.join(broadcast(ids), key, how) for how in ("semi", "anti")
        )
    else:
        salted = SaltedRows(df, key, spark_partition_id())
        matched, unmatched = (salted.join(ids, how) for how in ("semi", "anti"))
    original_cols = [f"`{name.replace('`', '``')}`" for name in df.columns]
    return matched.select(original_cols), unmatched.select(original_cols)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame | None, DataFrame]:
    """Return the rows whose key occurs more than ``limit`` times (None if empty), and the rest.

    This lets a job use a more expensive strategy for hot keys only. Keys are compared by hash, so a
    collision may mark a rare key as hot, but never the reverse. Null is treated as a regular key.
    """
    hash_col = unique_column_name(df, "key_hash")
    hashed = df.withColumn(hash_col, xxhash64(*keys))
    hot_keys = materialize(
        hashed.groupBy(hash_col).count().where(col("count") > limit).select(hash_col)
    )
    if hot_keys.isEmpty():
        return None, df
    hot_rows, other_rows = split_by_ids(hashed, hot_keys)
    return hot_rows.drop(hash_col), other_rows.drop(hash_col)


def with_group_totals(
    df: DataFrame, key: str, id_col: str, **aggs: tuple[Callable, Column | str]
) -> DataFrame:
    """Add per-key aggregates to each row, like a window partitioned by ``key`` but salted.

    Each aggregate is a (function, input) pair, such as ``size=(F.sum, "bytes")``. The function must
    be able to merge its own partial results, as sum, min and max can. Keys must not be null. The
    input is scanned twice.
    """
    salt_col = unique_column_name(df, "salt")
    num_salts = max(get_task_count(df.sparkSession), MIN_GROUP_SALTS)
    salted = df.withColumn(salt_col, pmod(F.hash(id_col), lit(num_salts)))
    partial_totals = salted.groupBy(key, salt_col).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    group_totals = partial_totals.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(key))
            for name, (agg_fn, _) in aggs.items()
        }
    )
    return salted.join(group_totals, [key, salt_col]).drop(salt_col)
