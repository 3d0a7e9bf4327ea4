"""Stratified random splits with exact sizes, without a full shuffle.

Class caps, train/val/test splits and cross-validation folds all order each stratum by a random key
and split it at given ranks. Ranking would shuffle every row, so only the boundary keys are looked
up. One pass counts keys per bucket, and a second sorts the few buckets that contain a boundary.
Each row is then assigned to a split by comparing its key with the boundary key literals.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when

from textscreen.functions.randomness import key_bucket
from textscreen.operators.frames import get_task_count

BUCKETS_PER_TASK = 16
# Small enough for every scan task to pre-aggregate its counts before the shuffle.
MAX_BUCKETS = 1 << 14


class RandomOrder:
    """An ordering of rows by random key within each of a small number of strata.

    Args:
        df: The input, scanned once on construction and once per call to :meth:`parts`.
        stratum: A non-null, low-cardinality expression, such as the label.
        key: A :func:`~textscreen.functions.randomness.random_key` of a 64-bit id that is unique
            within each stratum. Hashing such an id is one-to-one, so keys never collide.
    """

    def __init__(self, df: DataFrame, stratum: Column, key: Column):
        self._stratum, self._key = stratum, key
        bucket = key_bucket(
            key, min(BUCKETS_PER_TASK * get_task_count(df.sparkSession), MAX_BUCKETS)
        )
        self._keys = df.select(
            stratum.alias("stratum"), bucket.alias("bucket"), key.alias("key")
        )
        self._buckets: dict[object, list[int]] = defaultdict(list)
        self._rows_before: dict[object, list[int]] = defaultdict(lambda: [0])
        histogram = self._keys.groupBy("stratum", "bucket").count().collect()
        for name, bucket_id, count in sorted(histogram):
            self._buckets[name].append(bucket_id)
            self._rows_before[name].append(self._rows_before[name][-1] + count)
        self.sizes = {name: totals[-1] for name, totals in self._rows_before.items()}

    def parts(self, split_sizes: Mapping[object, Sequence[int]]) -> Column:
        """Return each row's 0-based split index, given the split sizes for each stratum.

        Any remaining rows form one extra split. Strata not in ``split_sizes`` get index 0.
        """
        bounds = {
            name: [rank for rank in accumulate(sizes) if rank < self.sizes.get(name, 0)]
            for name, sizes in split_sizes.items()
        }
        keys = self._keys_at(
            {(name, rank) for name in bounds for rank in bounds[name] if rank}
        )
        split_index = lit(0)
        for name, ranks in bounds.items():
            exceeded = [
                (self._key > keys[name, rank]).cast("int") if rank else 1
                for rank in ranks
            ]
            split_index = when(self._stratum == name, sum(exceeded)).otherwise(
                split_index
            )
        return split_index

    def _keys_at(self, ranks: set[tuple[object, int]]) -> dict[tuple[object, int], int]:
        """Look up the key for each (stratum, 1-based rank) pair."""
        if not ranks:
            return {}
        locations = {(name, rank): self._address(name, rank) for name, rank in ranks}
        _, buckets, bucket_ranks = zip(*locations.values())
        bucket_rank = row_number().over(
            Window.partitionBy("stratum", "bucket").orderBy("key")
        )
        candidates_df = (
            self._keys.where(col("bucket").isin(*buckets))
            .withColumn("place", bucket_rank)
            .where(col("place").isin(*bucket_ranks))
        )
        keys = {
            (row.stratum, row.bucket, row.place): row.key
            for row in candidates_df.collect()
        }
        return {
            stratum_rank: keys[location] for stratum_rank, location in locations.items()
        }

    def _address(self, name: object, rank: int) -> tuple[object, int, int]:
        index = bisect_left(self._rows_before[name], rank) - 1
        return name, self._buckets[name][index], rank - self._rows_before[name][index]
