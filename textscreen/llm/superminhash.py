"""Vectorised SuperMinHash signatures (Ertl, 2017) for batches of sets.

Each element permutes the slots and draws a candidate value in [j, j + 1) for the j-th one. Each slot
keeps its minimum candidate. An element that sets one slot's minimum is thus unlikely to set
another's, which roughly halves the variance of plain MinHash for sets smaller than the signature.
Once all of a set's slots are below j, no later candidate can lower them, so the set stops early.
"""

import numpy as np

from textscreen.llm.ragged import parent_indices
from textscreen.llm.words import mix64

FRACTION_BITS = 32
UNSET = np.iinfo(np.int64).max
# Batch size. The permutation buffer holds this many entries per slot.
ELEMENTS_AT_ONCE = 1 << 15


def draw_candidates(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's fixed-point candidate value and Fisher-Yates swap rank at ``rank``."""
    hashes = mix64(elements + np.uint64(rank << 48))
    fractions = (hashes & 0xFFFFFFFF).view(np.int64)
    swap_bits = (hashes >> 32).view(np.int64)
    return rank << FRACTION_BITS | fractions, rank + (
        swap_bits * (n_slots - rank) >> 32
    )


def signatures(offsets: np.ndarray, elements: np.ndarray, n_slots: int) -> np.ndarray:
    """Return a signature of ``n_slots`` values per set of 64-bit hashes (``UNSET`` if empty).

    The probability that two sets match in a slot equals their Jaccard similarity.
    """
    values = np.full((len(offsets) - 1, n_slots), UNSET)
    set_ids = parent_indices(offsets)
    # Batch sets of similar size together, since small sets need many more ranks than large ones.
    order = np.argsort(
        np.frexp(np.diff(offsets))[1].astype(np.uint8)[set_ids], kind="stable"
    )
    for start in range(0, len(order), ELEMENTS_AT_ONCE):
        batch_indices = order[start : start + ELEMENTS_AT_ONCE]
        _update_signatures(values, set_ids[batch_indices], elements[batch_indices])
    return values


def _update_signatures(
    values: np.ndarray, set_ids: np.ndarray, elements: np.ndarray
) -> None:
    """Update ``values`` in place, advancing all elements' Fisher-Yates shuffles rank by rank."""
    n_slots = values.shape[1]
    n_elements = len(elements)
    permutations = np.repeat(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), n_elements
    )
    element_ids = np.arange(n_elements)
    active_sets = np.flatnonzero(np.bincount(set_ids))
    is_active = np.ones(len(values), dtype=bool)
    for rank in range(n_slots):
        candidates, swap_ranks = draw_candidates(elements, rank, n_slots)
        swap_indices = swap_ranks * n_elements + element_ids
        np.minimum.at(
            values.reshape(-1),
            set_ids * n_slots + permutations[swap_indices],
            candidates,
        )
        permutations[swap_indices] = permutations[rank * n_elements + element_ids]
        is_finished = values[active_sets].max(axis=1) >> FRACTION_BITS <= rank
        if is_finished.all():
            return
        if is_finished.any():
            is_active[active_sets[is_finished]] = False
            active_sets = active_sets[~is_finished]
            keep_mask = is_active[set_ids]
            set_ids = set_ids[keep_mask]
            elements = elements[keep_mask]
            element_ids = element_ids[keep_mask]
