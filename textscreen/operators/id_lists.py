"""Token ids for an Arrow batch of texts, stored as flat NumPy arrays for use on executors."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the ids, so batch the texts to bound memory.
TEXTS_PER_BATCH = 4096
TOKEN_SEPARATOR = " "


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


@dataclass(frozen=True)
class IdLists:
    """A ragged array of token ids, where text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, ids: np.ndarray, lengths: np.ndarray) -> "IdLists":
        return cls(ids, _offsets(lengths))

    @classmethod
    def look_up(
        cls, token_lists: pa.Array, vocab: pa.Array, unknown_id: int = -1
    ) -> "IdLists":
        """Encode token lists as indices into ``vocab``, treating null lists as empty."""
        indices = pa.chunked_array(pc.index_in(pc.list_flatten(token_lists), vocab))
        chunks = [chunk.fill_null(unknown_id).to_numpy() for chunk in indices.chunks]
        lengths = pc.list_value_length(token_lists).fill_null(0)
        return cls.of_lengths(
            np.concatenate([np.empty(0, np.int64), *chunks]), lengths.to_numpy()
        )

    @classmethod
    def look_up_joined(
        cls, texts: pa.ChunkedArray, vocab: pa.ChunkedArray
    ) -> "IdLists":
        """Encode space-delimited tokens as int32 indices into ``vocab``, which must cover them all.

        Null texts yield empty lists. Hash tables hold one batch's tokens, never all of ``vocab``.
        """
        lengths = (
            pc.count_substring(texts, TOKEN_SEPARATOR).fill_null(-1).to_numpy() + 1
        )
        offsets = _offsets(lengths)
        ids = np.empty(offsets[-1], np.int32)
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch = texts.slice(start, TEXTS_PER_BATCH).combine_chunks()
            encoded, batch_vocab = cls.numbered(
                pc.split_pattern(batch, TOKEN_SEPARATOR)
            )
            mask = pc.is_in(vocab, batch_vocab)
            id_map = np.flatnonzero(mask)[
                pc.index_in(batch_vocab, vocab.filter(mask)).to_numpy()
            ]
            ids[offsets[start] : offsets[start + len(encoded)]] = id_map[encoded.ids]
        return cls(ids, offsets)

    @classmethod
    def numbered(cls, token_lists: pa.Array) -> tuple["IdLists", pa.Array]:
        """Dictionary-encode token lists and return the ids and the dictionary."""
        encoded = pc.list_flatten(token_lists).dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        lengths = pc.list_value_length(token_lists).fill_null(0)
        return cls.of_lengths(ids, lengths.to_numpy()), encoded.dictionary

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, pa.array(self.ids, pa.int64()))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each id belongs to."""
        return np.arange(len(self)).repeat(self.lengths)

    def sums(self, values_by_id: np.ndarray) -> np.ndarray:
        """Sum ``values_by_id`` over the ids of each text."""
        if len(self) <= TEXTS_PER_BATCH:
            return np.bincount(self.owners, values_by_id[self.ids], len(self))
        starts = range(0, len(self), TEXTS_PER_BATCH)
        batches = (self.slice(start, start + TEXTS_PER_BATCH) for start in starts)
        return np.concatenate([batch.sums(values_by_id) for batch in batches])

    def totals(self, values_by_text: np.ndarray, id_count: int) -> np.ndarray:
        """Sum ``values_by_text`` for each id, adding a text's value once per occurrence."""
        totals = np.zeros(id_count)
        for start in range(0, len(self), TEXTS_PER_BATCH):
            batch = self.slice(start, start + TEXTS_PER_BATCH)
            np.add.at(totals, batch.ids, values_by_text[start:][batch.owners])
        return totals

    def count(self, token_id: int) -> np.ndarray:
        """Count the occurrences of ``token_id`` in each text."""
        return self.where(self.ids == token_id).lengths

    def relabel(self, new_ids: np.ndarray) -> "IdLists":
        """Remap every id using ``new_ids`` as a lookup table."""
        return IdLists(new_ids[self.ids], self.offsets)

    def where(self, mask: np.ndarray) -> "IdLists":
        """Filter the ids by a boolean mask, preserving text boundaries."""
        indices = np.flatnonzero(mask)
        return IdLists(self.ids[indices], indices.searchsorted(self.offsets))

    def head(self, count: int) -> "IdLists":
        """Truncate each text to its first ``count`` ids."""
        lengths = np.minimum(self.lengths, count)
        runs = np.column_stack([lengths, self.lengths - lengths]).ravel()
        return IdLists(
            self.ids[np.tile([True, False], len(self)).repeat(runs)], _offsets(lengths)
        )

    def prepend(self, token_id: int) -> "IdLists":
        return self._insert(self.offsets[:-1], token_id)

    def append(self, token_id: int) -> "IdLists":
        return self._insert(self.offsets[1:], token_id)

    def _insert(self, indices: np.ndarray, token_id: int) -> "IdLists":
        return IdLists(
            np.insert(self.ids, indices, token_id),
            self.offsets + np.arange(len(self) + 1),
        )

    def slice(self, start: int, stop: int) -> "IdLists":
        """Return the texts from ``start`` (inclusive) to ``stop`` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        return IdLists(self.ids[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "IdLists":
        """Return the texts at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        offsets = _offsets(lengths)
        shifts = self.offsets[indices] - offsets[:-1]
        ids = np.empty(offsets[-1], self.ids.dtype)
        for start in range(0, len(indices), TEXTS_PER_BATCH):
            stop = min(start + TEXTS_PER_BATCH, len(indices))
            first, last = offsets[start], offsets[stop]
            positions = np.arange(first, last) + shifts[start:stop].repeat(
                lengths[start:stop]
            )
            ids[first:last] = self.ids[positions]
        return IdLists(ids, offsets)

    def similar_lengths(self, batch_size: int) -> list[np.ndarray]:
        """Group text indices into batches by text length to minimize padding."""
        by_length = np.argsort(self.lengths, kind="stable")
        return [
            by_length[start : start + batch_size]
            for start in range(0, len(self), batch_size)
        ]

    def padded(self, pad_id: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return a right-padded matrix with one row per text, and its attention mask."""
        mask = np.arange(self.lengths.max()) < self.lengths[:, None]
        matrix = np.full(mask.shape, pad_id, self.ids.dtype)
        matrix[mask] = self.ids
        return matrix, mask
