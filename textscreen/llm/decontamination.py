"""Detect benchmark contamination in documents using approximate string matching.

An item allowed k edits is split into k + 1 pieces, so by the pigeonhole principle any match
contains one piece unchanged. A single Aho-Corasick scan of a text finds the pieces of all items.
The same argument applies to runs of consecutive pieces: some run of g pieces has fewer than g
edits. Each hit is therefore prefiltered against its run, which fits in a machine word, before it
is verified against the whole item. There are no false negatives.

Texts are compared in lower case, with each sequence of characters other than letters, marks and
numbers collapsed to a single space.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from textscreen.errors import ConfigurationError
from textscreen.llm.batches import map_texts
from textscreen.llm.edit_distance import (
    WORD_BITS,
    find_best_match_end,
    batch_min_distances,
)
from textscreen.llm.ragged import (
    code_points,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from textscreen.llm.tables import sanitise_text
from textscreen.llm.words import normalise_characters, split_words
from textscreen.sources.workspace import materialize

ERROR_RATE = 0.1
MIN_ITEM_LENGTH = 20
# Every task builds an automaton that uses about 50 times the byte size of its items.
ITEM_BYTES_PER_SCAN = 4 << 20
HITS_AT_ONCE = 4096
# The prefilter compares code points modulo this value; collisions can only lower a distance.
CHARACTER_CLASSES = 61
MATCH_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), **dict.fromkeys(["edits", "start", "end"], pa.int32())}
)
MATCHES_TYPE = "ARRAY<STRUCT<item_id: BIGINT, edits: INT, start: INT, end: INT>>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_length: int = MIN_ITEM_LENGTH,
    item_bytes_per_scan: int = ITEM_BYTES_PER_SCAN,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the best match of each item in ``text``.

    ``items`` has ``item_id`` and ``text`` columns. An item of n characters matches with up to
    ``error_rate`` * n edits. A match has ``item_id``, ``edits``, and ``start`` and ``end`` as code
    point offsets into the original text; ties go to the first match. Null and empty texts never
    match. Items shorter than ``min_item_length`` are skipped, as they could match by chance.
    Items are deduplicated, while duplicate documents each get their own result.

    The documents are not shuffled. They are scanned once per ``item_bytes_per_scan`` of items.
    """
    if not 0 <= error_rate < 1:
        raise ConfigurationError("The error rate must be at least 0 and below 1.")
    items = items.select(
        col("item_id").cast("long"), sanitise_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_scans = math.ceil(total_bytes / item_bytes_per_scan)
    docs = docs.withColumn("matches", array().cast(MATCHES_TYPE))
    for scan in range(n_scans):
        shard = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_scans)) == scan
        ).toArrow()
        matcher = ItemMatcher(shard, error_rate, min_item_length)
        matches = concat("matches", map_texts(matcher.matches, MATCHES_TYPE))
        # Materialize between scans so that a task never holds two automata in memory.
        docs = (materialize(docs) if scan else docs).withColumn(
            "matches", sort_array(matches)
        )
    return docs.withColumn("contaminated", size("matches") > 0)


def normalise_texts(texts: pa.StringArray) -> list[str]:
    """Join the words of each case-folded text with single spaces."""
    return pc.binary_join(list_array(*split_words(texts)), " ").to_pylist()


class PieceIndex:
    """An Aho-Corasick index of item pieces, with bit masks for prefiltering runs of pieces."""

    def __init__(self, items: Sequence[str], max_edits_per_item: Sequence[int]):
        pieces, runs, masks = [], [], []
        for index, (item, max_edits) in enumerate(zip(items, max_edits_per_item)):
            offsets = _even_split_offsets(len(item), max_edits + 1)
            pieces_per_run = max(1, WORD_BITS // math.ceil(len(item) / (max_edits + 1)))
            for first, end in pairwise(
                _even_split_offsets(
                    max_edits + 1, math.ceil((max_edits + 1) / pieces_per_run)
                )
            ):
                for start, stop in pairwise(offsets[first : end + 1]):
                    pieces.append((item[start:stop], len(runs), stop))
                pattern = item[offsets[first] : offsets[end]][:WORD_BITS]
                runs.append((index, offsets[first], len(pattern), end - first - 1))
                masks.append(_class_masks(pattern))
        pieces.sort()
        self._runs = np.array(runs, np.int64)
        self._masks = np.array(masks, np.uint64).reshape(-1)
        self._uses = np.array([piece[1:] for piece in pieces], np.int64)
        group_starts = run_starts(
            np.array([piece[0] for piece in pieces], dtype=object)
        )
        self._use_offsets = np.append(group_starts, len(pieces))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, first in enumerate(group_starts):
            self._automaton.add_word(pieces[first][0], index)
        self._automaton.make_automaton()

    def anchors(self, text: str) -> Iterator[list[int]]:
        """Yield ``[item index, estimated start, hit position]`` for hits passing the prefilter."""
        char_classes = (code_points(text) % CHARACTER_CLASSES).astype(np.uint8)
        hits = chain.from_iterable(self._automaton.iter(text))
        while len(hit_batch := np.fromiter(islice(hits, 2 * HITS_AT_ONCE), np.int64)):
            positions = hit_batch[0::2]
            piece_ids = hit_batch[1::2]
            n_postings = self._use_offsets[piece_ids + 1] - self._use_offsets[piece_ids]
            # Hits fan out when many items share a piece, so split the batch into smaller chunks.
            chunk_starts = run_starts(
                lengths_to_offsets(n_postings)[:-1] // HITS_AT_ONCE
            )
            for chunk in np.split(np.arange(len(piece_ids)), chunk_starts[1:]):
                postings = self._uses[
                    concat_ranges(
                        self._use_offsets[piece_ids[chunk]], n_postings[chunk]
                    )
                ]
                yield from self._tested(
                    char_classes,
                    np.repeat(positions[chunk], n_postings[chunk]),
                    *postings.T,
                )

    def _tested(
        self,
        char_classes: np.ndarray,
        positions: np.ndarray,
        runs: np.ndarray,
        piece_ends: np.ndarray,
    ) -> list[list[int]]:
        item_indices, run_offsets, lengths, max_edits = self._runs[runs].T
        item_starts = positions + 1 - piece_ends
        window = np.arange((lengths + 2 * max_edits).max())[:, None]
        characters = char_classes.take(
            window + (item_starts + run_offsets - max_edits), mode="clip"
        )
        match_masks = self._masks.take(runs * CHARACTER_CLASSES + characters)
        is_candidate = batch_min_distances(match_masks, lengths) <= max_edits
        return np.column_stack([item_indices, item_starts, positions])[
            is_candidate
        ].tolist()


class ItemMatcher:
    """Finds the best approximate match of each benchmark item in each text of a batch."""

    def __init__(self, items: pa.Table, error_rate: float, min_item_length: int):
        texts = normalise_texts(
            normalise_characters(items["text"].combine_chunks().cast(pa.string()))
        )
        valid_indices = [
            i for i, text in enumerate(texts) if len(text) >= max(min_item_length, 1)
        ]
        self._ids = (
            items["item_id"].take(pa.array(valid_indices, pa.int64())).to_pylist()
        )
        self._items = [texts[i] for i in valid_indices]
        self._budgets = [math.floor(error_rate * len(item)) for item in self._items]

    @functools.cached_property
    def _index(self) -> PieceIndex:
        return PieceIndex(self._items, self._budgets)

    def matches(self, texts: pa.StringArray) -> pa.ListArray:
        case_folded = normalise_characters(texts)
        docs = normalise_texts(case_folded)
        doc_matches = [[] for _ in range(len(texts))]
        for (doc_index, item_index), starts in self._candidates(docs).items():
            if best_match := _find_best_match(
                self._items[item_index],
                self._budgets[item_index],
                docs[doc_index],
                starts,
            ):
                edits, start, end = best_match
                offsets = _original_offsets(case_folded[doc_index].as_py())
                doc_matches[doc_index].append(
                    (self._ids[item_index], edits, offsets[start], offsets[end - 1] + 1)
                )
        return pa.array(doc_matches, pa.list_(MATCH_ARROW_TYPE))

    def _candidates(self, docs: list[str]) -> dict[tuple[int, int], set[int]]:
        """Return approximate candidate start offsets, keyed by (document index, item index)."""
        candidates: dict[tuple[int, int], set[int]] = {}
        offsets = lengths_to_offsets([len(doc) + 1 for doc in docs])
        for item_index, start, position in (
            self._index.anchors("\n".join(docs)) if self._items else ()
        ):
            doc_index = int(offsets.searchsorted(position, "right")) - 1
            candidates.setdefault((doc_index, item_index), set()).add(
                start - int(offsets[doc_index])
            )
        return candidates


def _find_best_match(
    item: str, max_edits: int, text: str, starts: set[int]
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) of the best match near ``starts``; None if over ``max_edits``."""
    windows: list[list[int]] = []
    for start in sorted(starts):
        if not windows or start - max_edits > windows[-1][1]:
            windows.append([max(start - max_edits, 0), 0])
        windows[-1][1] = start + len(item) + max_edits
    results = (
        (find_best_match_end(item, text[low:high]), low) for low, high in windows
    )
    edits, end = min((edits, low + end) for (edits, end), low in results)
    if edits > max_edits:
        return None
    _, length = find_best_match_end(
        item[::-1], text[max(end - len(item) - edits, 0) : end][::-1]
    )
    return edits, end - length, end


def _original_offsets(case_folded: str) -> np.ndarray:
    """Map each character of the whitespace-normalised text to its offset in ``case_folded``."""
    in_word = code_points(case_folded) != ord(" ")
    return np.flatnonzero(in_word | np.append(False, in_word[:-1]))


def _even_split_offsets(length: int, parts: int) -> list[int]:
    return [part * length // parts for part in range(parts + 1)]


def _class_masks(pattern: str) -> list[int]:
    masks = [0] * CHARACTER_CLASSES
    for position, character in enumerate(pattern):
        masks[ord(character) % CHARACTER_CLASSES] |= 1 << position
    return masks
