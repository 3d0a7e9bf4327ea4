"""Connected components using union-find, run locally in each task and then merged across tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from textscreen.operators.skew import SaltedRows
from textscreen.sources.workspace import CheckpointChain, materialize

LINK_SCHEMA = "node BIGINT, parent BIGINT"


def spanning_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "parent": nodes[parents[non_roots]]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's root (the smallest node), returned as ``parent``.

    Roots have no output row. Each iteration unions the parents of every node and then applies
    pointer jumping, so the iteration count is logarithmic in the longest path. No task has to hold
    a whole component, and salting spreads the children of high-degree nodes across tasks.
    """
    endpoints = ("node", "parent")
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    checkpoints = CheckpointChain()
    while True:
        parents = edges.groupBy("node").agg(collect_set("parent").alias("parents"))
        with checkpoints.step():
            forest = materialize(parents.mapInArrow(_union_parents, LINK_SCHEMA))
            unconverged = materialize(_find_unconverged_nodes(forest))
        if unconverged.isEmpty():
            return forest
        children = SaltedRows(forest, "parent", "node")
        edges = children.join(unconverged, "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def _union_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].take(pc.list_parent_indices(batch["parents"]))
        yield spanning_stars(nodes.to_numpy(), batch["parents"].flatten().to_numpy())


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Find nodes with multiple parents or both a parent and children, keyed as ``parent``."""
    as_child = struct(col("node").alias("parent"), col("parent").alias("grandparent"))
    as_parent = struct("parent", lit(None).cast("long").alias("grandparent"))
    n_parents = count("grandparent")
    return (
        forest.select(inline(array(as_child, as_parent)))
        .groupBy("parent")
        .agg(
            F.min("grandparent").alias("grandparent"),
            ((n_parents > 0) & (count("*") > 1)).alias("unsettled"),
        )
        .where("unsettled")
        .drop("unsettled")
    )
