"""Class capping: reproducible, exact-size random sampling stratified by source and label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from textscreen.functions.randomness import random_key
from textscreen.operators.dealing import RandomOrder
from textscreen.settings import CLASS_CAP, SEED


def cap_classes(
    labelled: DataFrame,
    cap: int = CLASS_CAP,
    exempt: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Sample ``min(cap, n)`` of the n rows per source and label, and add n as ``class_rows``.

    Sampling is uniform and independent of the text. Sources in ``exempt`` are not downsampled.
    """
    order = _build_sampling_order(labelled, seed)
    class_rows = lit(None)
    for stratum, size in order.sizes.items():
        class_rows = when(_source_label_key() == stratum, size).otherwise(class_rows)
    sampled = labelled.where(_cap_tier(order, [cap], exempt) == 0)
    return sampled.withColumn("class_rows", class_rows.cast("long"))


def with_cap_tier(
    labelled: DataFrame,
    caps: Sequence[int],
    exempt: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add ``tier``, the index of the first of the ascending ``caps`` whose sample includes the row.

    Samples are nested, so a single table describes all of them. Rows that are in no sample
    get ``len(caps)``.
    """
    return labelled.withColumn(
        "tier", _cap_tier(_build_sampling_order(labelled, seed), caps, exempt)
    )


def _source_label_key() -> Column:
    return concat_ws(":", "source", "label")


def _build_sampling_order(labelled: DataFrame, seed: int) -> RandomOrder:
    return RandomOrder(
        labelled, _source_label_key(), random_key(seed, "cap", "source", "source_id")
    )


def _cap_tier(order: RandomOrder, caps: Sequence[int], exempt: Sequence[str]) -> Column:
    tier_sizes = [cap - previous_cap for previous_cap, cap in zip([0, *caps], caps)]
    if any(size < 0 for size in tier_sizes):
        raise ValueError(f"Caps must rise from 0, but are {list(caps)}")
    tier = order.parts(dict.fromkeys(order.sizes, tier_sizes))
    return when(col("source").isin(list(exempt)), 0).otherwise(tier)
