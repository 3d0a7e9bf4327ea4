"""Myers' bit-parallel edit distance (1999) between a pattern and its closest substring of a text.

Each column of the dynamic programming matrix is encoded as two bit masks, marking the rows with a
positive (``vp``) or negative (``vn``) vertical delta; ``hp`` and ``hn`` are the horizontal
equivalents. The same update works on Python integers of any width and on arrays of 64-bit words.
"""

import numpy as np

WORD_BITS = 64


def _advance_column(match_mask, vp, vn, last_row):
    """Return the next column's vertical delta masks and the distance delta in the last row."""
    diagonal_zero = ((match_mask & vp) + vp ^ vp) | match_mask | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    delta = (hp >> last_row & 1) - (hn >> last_row & 1)
    hp, hn = hp << 1, hn << 1
    return hn | ~(diagonal_zero | hp), hp & diagonal_zero, delta


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best-matching substring of ``text``."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    row_mask = (1 << len(pattern)) - 1
    vp, vn, distance = row_mask, 0, len(pattern)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        match_mask = char_masks.get(character, 0)
        vp, vn, delta = _advance_column(
            match_mask, vp & row_mask, vn & row_mask, len(pattern) - 1
        )
        distance += delta
        if distance < best[0]:
            best = (distance, end)
    return best


def batch_min_distances(match_masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the minimum substring edit distance for each (pattern, text) pair in a batch.

    Patterns are limited to 64 characters. ``match_masks[position, pair]`` has a bit set for each
    pattern character that equals the text character at that position.
    """
    distances = lengths.astype(np.uint64)
    min_distances = distances.copy()
    last_rows = distances - 1
    vp = ~np.zeros_like(distances)
    vn = np.zeros_like(distances)
    for match_mask in match_masks:
        vp, vn, delta = _advance_column(match_mask, vp, vn, last_rows)
        distances += delta
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances.astype(np.int64)
