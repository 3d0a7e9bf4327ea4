"""Vectorised word tokenisation and shingling of text batches, with no per-word Python calls."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textscreen.llm.ragged import (
    string_buffers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    string_array,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

NON_ASCII_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
SEPARATOR_TO_SPACE_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def normalise_characters(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase texts and replace each character except letters, marks and numbers with a space."""
    offsets, data = string_buffers(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    return string_array(offsets, SEPARATOR_TO_SPACE_TABLE.take(data))


def split_words(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Split texts on ASCII whitespace and return per-text offsets and the flattened words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return (
        lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
        word_lists.flatten(),
    )


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its (position, byte) pairs."""
    encoded = words.dictionary_encode()
    offsets, data = string_buffers(encoded.dictionary)
    positions = concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
    hashes = np.add.reduceat(
        mix64((positions << 8 | data).view(np.uint64)), offsets[:-1]
    )
    return hashes[encoded.indices.to_numpy()]


def shingle_sets(
    texts: pa.StringArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted 64-bit hashes of each text's distinct word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces a single
    shingle of all its words, and a text with no words produces none.
    """
    word_offsets, words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    starts = concat_ranges(word_offsets[:-1], n_shingles)
    ends = np.repeat(word_offsets[1:], n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_size):
        positions = starts + shift
        hashes = mix64(
            hashes ^ word_hashes.take(positions, mode="clip") * (positions < ends)
        )
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = run_starts(parent_indices(offsets), hashes)
    return np.searchsorted(distinct_indices, offsets), hashes[distinct_indices]
