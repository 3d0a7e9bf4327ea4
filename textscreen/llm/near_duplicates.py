"""Near-duplicate detection using SuperMinHash LSH banding, exact verification and union-find.

Texts with identical shingle sets are deduplicated first. Texts whose signatures match on a whole
band share a bucket. Candidate pairs are never materialised as rows: texts are assigned to tiles of
bounded size, and each tile compares its full shingle sets in one batch and emits only a spanning
forest of the matches. Verification runs in two passes.

1. Each text is assigned to up to two small tiles in its largest buckets. This takes linear time,
   and because the tiles overlap it connects even very large groups of near-duplicates.
2. Buckets that still span several groups are compared exhaustively, one pair of blocks at a time.
   Block pairs within the same large group are skipped, as are texts that share too few shingles
   with other groups to match. Neither optimisation drops a candidate that could link two groups.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from textscreen.llm.batches import map_texts
from textscreen.llm.ragged import list_array, parent_indices, run_starts, struct_array
from textscreen.llm.superminhash import signatures
from textscreen.llm.tables import sanitise_text
from textscreen.llm.union_find import LINK_SCHEMA, connected_components, spanning_stars
from textscreen.llm.words import shingle_sets
from textscreen.operators.frames import with_struct_fields
from textscreen.operators.skew import SaltedRows, split_by_ids, with_group_totals
from textscreen.sources.workspace import materialize

FIRST_TILE_TEXTS = 64
SHINGLES_PER_PRODUCT = 2048
SKETCH_TYPE = "n_shingles BIGINT, digest BINARY, signature BINARY"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block size limits.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. With 40 bands of 6 slots, the probability that a pair shares no bucket (a
    false negative) is 5e-6 at exactly 80% similarity and 6e-9 at 85%. A block holds about
    ``block_texts`` texts or ``block_bytes`` bytes, whichever limit is reached first.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_slots: int = 6
    block_texts: int = 512
    block_bytes: int = 2 << 20

    def shingles(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's shingle set as 64-bit hashes."""
        offsets, shingles = shingle_sets(texts, self.shingle_words)
        return list_array(offsets, shingles.view(np.int64))

    def sketch(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the size, digest and signature (one byte per slot) of each text's shingle set."""
        offsets, shingles = shingle_sets(texts, self.shingle_words)
        minhashes = signatures(offsets, shingles, self.bands * self.band_slots).astype(
            np.uint8
        )
        digests = [
            hashlib.sha256(hashes).digest()
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        return struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            signature=pa.array([row.tobytes() for row in minhashes], pa.binary()),
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Check exact Jaccard similarity within a tile and return a spanning forest of matches."""
        texts = tile["text"].combine_chunks().cast(pa.string())
        offsets, shingles = shingle_sets(texts, self.shingle_words)
        overlap = _intersection_sizes(offsets, shingles)
        sizes = np.diff(offsets)
        is_match = 100 * overlap >= self.percent * np.maximum(
            sizes[:, None] + sizes - overlap, 1
        )
        left, right = np.nonzero(np.triu(is_match, 1))
        nodes = tile["node"].to_numpy()
        return pa.table(spanning_stars(nodes[left], nodes[right]))


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` per row of ``doc_id`` and ``text``.

    Each component is identified by its smallest document id, and that document is kept. Words are
    split on ASCII whitespace, with only A-Z lowercased. Null texts and texts without words never
    match. Each id must identify a single text, and duplicate rows all get the same result. Rows
    with a null id are excluded from matching: they are kept and have a null component.
    """
    rows = docs.select(
        col("doc_id").cast("long").alias("node"), sanitise_text().alias("text")
    )
    sketch = map_texts(similarity.sketch, SKETCH_TYPE)
    weighted = rows.withColumn("weight", _text_weight(similarity))
    sketches = materialize(with_struct_fields(weighted, sketch).drop("text"))
    unique_sketches = materialize(
        sketches.where(col("node").isNotNull() & (col("n_shingles") > 0))
        .groupBy("digest")
        .agg(
            *(
                min_by(name, "node").alias(name)
                for name in ("node", "weight", "signature")
            )
        )
    )
    bucketed = materialize(_shared_buckets(unique_sketches, similarity))
    candidate_texts, _ = split_by_ids(rows, bucketed.select("node"))
    candidates = materialize(
        bucketed.join(candidate_texts.dropDuplicates(["node"]), "node")
    )
    groups = _cluster_candidates(candidates, similarity)
    roots_by_digest = unique_sketches.join(groups, "node", "left").select(
        "digest", coalesce("parent", "node").alias("root")
    )
    clustered = SaltedRows(sketches, "digest", "node").join(roots_by_digest, "left")
    component = when(col("node").isNotNull(), coalesce("root", "node"))
    return clustered.select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_groups`, deduplicated by ``doc_id``."""
    duplicate_ids = materialize(
        near_duplicate_groups(docs, similarity)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
        .where(~col("kept") | (col("rows") > 1))
    )
    _, unaffected_docs = split_by_ids(docs, duplicate_ids.select("doc_id"))
    repeated_docs, _ = split_by_ids(docs, duplicate_ids.where("kept").select("doc_id"))
    return unaffected_docs.union(repeated_docs.dropDuplicates(["doc_id"]))


def _cluster_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run both passes, mapping each non-root ``node`` to its group's smallest id as ``parent``."""
    groups = connected_components(
        _verified(_assign_first_tiles(candidates), similarity)
    )
    unresolved = _find_unresolved_texts(candidates, groups, similarity)
    if unresolved.isEmpty():
        return groups
    texts = _assign_units(
        _prune_unlinkable_texts(unresolved, candidates, similarity), similarity
    )
    new_links = materialize(
        _verified(_assign_remaining_tiles(texts, candidates), similarity)
    )
    return (
        groups
        if new_links.isEmpty()
        else connected_components(groups.unionByName(new_links))
    )


def _shared_buckets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``buckets`` each text shares with others, largest first. Omit texts with none.

    A bucket is identified by a hash of its members, which deduplicates buckets across bands.
    """
    width = similarity.band_slots
    band_keys = [
        xxhash64(lit(band), substring("signature", 1 + band * width, width))
        for band in range(similarity.bands)
    ]
    members = sketches.select(
        "node", "weight", explode(array(*band_keys)).alias("band_key")
    )
    size = count("*")
    n_blocks = _block_count(F.sum("weight"), similarity)
    bucket = struct(
        size.alias("size"),
        bit_xor(xxhash64("node")).alias("name"),
        greatest(ceil(size / FIRST_TILE_TEXTS), n_blocks).alias("tiles"),
    )
    shared_buckets = materialize(
        members.groupBy("band_key")
        .agg(bucket.alias("bucket"))
        .where(col("bucket.size") > 1)
    )
    bucket_sizes = shared_buckets.select("band_key", col("bucket.size").alias("count"))
    return (
        SaltedRows(members, "band_key", "node", bucket_sizes)
        .join(shared_buckets)
        .groupBy("node")
        .agg(
            F.max("weight").alias("weight"),
            sort_array(collect_set("bucket"), asc=False).alias("buckets"),
        )
    )


def _assign_first_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each text to a tile in each of its two largest buckets.

    A text with only one bucket is assigned twice within it if that bucket has several tiles.
    """
    largest = col("buckets")[0]
    second = coalesce(get("buckets", 1), when(largest["tiles"] > 1, largest))
    members = candidates.select("node", "text", posexplode(array(largest, second)))
    salt = pmod(xxhash64("pos", "node"), col("col.tiles"))
    return members.where(col("col").isNotNull()).withColumn(
        "tile", xxhash64("col.name", salt)
    )


def _assign_remaining_tiles(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign tiles that cover every pair of texts in the same bucket but in different groups."""
    units = texts.select(
        explode("buckets").alias("name"), "unit", "blocks", "mixed"
    ).distinct()
    other_units = units.select(
        "name", col("unit").alias("other_unit"), col("blocks").alias("other_blocks")
    )
    unit_pairs = (
        units.join(other_units, "name")
        .where((col("unit") != col("other_unit")) | col("mixed"))
        .select("unit", "blocks", "other_unit", "other_blocks")
        .distinct()
        .withColumn("block", explode(_all_block_ids("unit", "blocks")))
    )
    block_cols = ("block", "other_block")
    return (
        texts.select("node", _assigned_block_id("unit", "blocks").alias("block"))
        .join(candidates.select("node", "text"), "node")
        .join(unit_pairs, "block")
        .withColumn(
            "other_block", explode(_all_block_ids("other_unit", "other_blocks"))
        )
        .withColumn("tile", xxhash64(least(*block_cols), greatest(*block_cols)))
    )


def _find_unresolved_texts(
    candidates: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find texts in buckets that span several groups and were not covered by a single tile.

    Returns each text's unresolved ``buckets``, its ``group``, its ``large_group`` (the group id if
    the group is large, otherwise null) and its ``neighbourhood`` (the largest bucket of any text
    it shares an unresolved bucket with).
    """
    sized_groups = with_group_totals(groups, "parent", "node", members=(F.sum, lit(1)))
    is_large = 4 * col("members") >= similarity.block_texts
    texts = materialize(
        candidates.join(sized_groups, "node", "left").select(
            "node",
            "weight",
            "buckets",
            coalesce("parent", "node").alias("group"),
            when(is_large, col("parent")).alias("large_group"),
        )
    )
    members = texts.withColumn("largest", col("buckets")[0]).select(
        "node", "weight", "group", "large_group", "largest", posexplode("buckets")
    )
    in_single_tile = (col("pos") < 2) & (col("col.tiles") == 1)
    with_bucket_stats = with_group_totals(
        members.withColumn("name", col("col.name")),
        "name",
        "node",
        lowest=(F.min, "group"),
        highest=(F.max, "group"),
        finished=(F.min, in_single_tile),
        reach=(F.max, "largest"),
    )
    return materialize(
        with_bucket_stats.where((col("lowest") < col("highest")) & ~col("finished"))
        .groupBy("node", "weight", "group", "large_group")
        .agg(
            F.max("reach")["name"].alias("neighbourhood"),
            collect_set("name").alias("buckets"),
        )
    )


def _prune_unlinkable_texts(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop texts that share too few shingles with all other groups combined to match any of them.

    Texts with only one passage in common create very large buckets; this prunes them in linear time.
    """

    def explode_shingles(df: DataFrame) -> DataFrame:
        rows = df.select("node", "group").join(
            candidates.select("node", "text"), "node"
        )
        shingled = rows.withColumn(
            "set", map_texts(similarity.shingles, "ARRAY<BIGINT>")
        )
        return shingled.select("node", "group", explode("set").alias("shingle"))

    shared = materialize(
        explode_shingles(texts)
        .groupBy("shingle")
        .agg(
            count("*").alias("count"), (F.min("group") < F.max("group")).alias("shared")
        )
        .where("shared")
    )
    unlinkable = (
        SaltedRows(
            explode_shingles(texts.where("large_group IS NULL")),
            "shingle",
            "node",
            shared,
        )
        .join(shared, "left")
        .groupBy("node")
        .agg((100 * count("shared") < similarity.percent * count("*")).alias("alone"))
        .where("alone")
    )
    return materialize(texts.join(unlinkable, "node", "anti"))


def _assign_units(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add the blocking key ``unit`` (large group, else neighbourhood) and its ``blocks`` count."""
    is_mixed = col("large_group").isNull()
    unit = xxhash64(is_mixed, coalesce("large_group", "neighbourhood"))
    with_units = texts.withColumns({"unit": unit, "mixed": is_mixed})
    with_totals = with_group_totals(with_units, "unit", "node", total=(F.sum, "weight"))
    return materialize(
        with_totals.withColumn("blocks", _block_count(col("total"), similarity))
    )


def _text_weight(similarity: SimilarityConfig) -> Column:
    """Return a text's weight in bytes, capped at half a block to avoid creating empty blocks."""
    lower = similarity.block_bytes // similarity.block_texts
    upper = similarity.block_bytes // 2
    return least(greatest(octet_length("text"), lit(lower)), lit(upper))


def _block_count(weight: Column, similarity: SimilarityConfig) -> Column:
    return ceil(weight / similarity.block_bytes)


def _assigned_block_id(unit_col: str, n_blocks_col: str) -> Column:
    return xxhash64(unit_col, pmod(xxhash64(unit_col, "node"), col(n_blocks_col)))


def _all_block_ids(unit_col: str, n_blocks_col: str) -> Column:
    block_indices = sequence(lit(0).cast("long"), col(n_blocks_col) - 1)
    return transform(block_indices, lambda index: xxhash64(unit_col, index))


def _verified(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    tiles = seats.select("tile", "node", "text").groupBy("tile")
    return tiles.applyInArrow(lambda tile: similarity.verify(tile), LINK_SCHEMA)


def _intersection_sizes(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
    set_indices = parent_indices(offsets)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    overlap = np.zeros((n_sets, n_sets), np.int64)
    cursor = 0
    for start in range(0, len(doc_freqs), SHINGLES_PER_PRODUCT):
        batch_freqs = doc_freqs[start : start + SHINGLES_PER_PRODUCT]
        rows = np.repeat(np.arange(len(batch_freqs)), batch_freqs)
        incidence = np.zeros((len(batch_freqs), n_sets), np.float32)
        incidence[rows, set_indices[cursor : cursor + len(rows)]] = 1
        overlap += (incidence.T @ incidence).astype(np.int64)
        cursor += len(rows)
    return overlap
