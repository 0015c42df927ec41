"""Vectorized word shingling, SuperMinHash signatures and set intersections for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradeloom.llm.batches import (
    hash_strings,
    index_words,
    parent_indices,
    pad_segments,
    start_offsets,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Chunk size, in cells of the set-by-shingle incidence matrix, when counting intersections.
_CELLS_PER_STEP = 2**22


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each full text.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than ``shingle_words``
    yields a single shingle, and a text with no words yields none.
    """
    words = index_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    padding = shingle_words - 1
    hashes = pad_segments(
        hash_strings(words.distinct)[words.codes], words.counts, padding
    )
    num_positions = len(hashes) - padding
    shingles = hashes[:num_positions]
    for offset in range(1, shingle_words):
        shingles = _mix64(shingles) + hashes[offset : offset + num_positions]
    counts = np.maximum(words.counts - padding, words.counts > 0)
    starts = start_offsets(words.counts + padding)
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def superminhash(sets: list[np.ndarray], size: int, seed: int = 0) -> np.ndarray:
    """Compute a signature of ``size`` slots for each set, following Ertl, "SuperMinHash" (2017).

    Each element generates its own permutation of the slots and proposes ``rank + fraction`` for the
    slot at each rank; every slot keeps its minimum. Because one element rarely fills many slots,
    the Jaccard estimate has lower variance than with independent hashes. A later rank always gives
    a larger value, so a set can stop early once all its slots are filled.

    Each value stores the rank in its upper 32 bits and the fraction in its lower 32 bits.
    """
    empty_slot = np.iinfo(np.uint64).max
    signatures = np.full((len(sets), size), empty_slot, np.uint64)
    set_ids = parent_indices(np.array([len(elements) for elements in sets]))
    states = _mix64(np.concatenate(sets) ^ np.uint64(seed))
    permutations = None
    for rank in range(size):
        states += np.uint64(_GOLDEN_GAMMA)
        random_bits = _mix64(states)
        swap_indices = rank + (
            (random_bits >> 32) * np.uint64(size - rank) >> 32
        ).astype(np.int64)
        slots = (
            swap_indices
            if permutations is None
            else permutations[row_offsets + swap_indices]
        )
        candidates = np.uint64(rank << 32) | (random_bits & np.uint64(0xFFFFFFFF))
        np.minimum.at(signatures.reshape(-1), set_ids * size + slots, candidates)
        active = np.flatnonzero((signatures == empty_slot).any(axis=1)[set_ids])
        if not len(active):
            break
        set_ids = set_ids[active]
        states = states[active]
        swap_indices = swap_indices[active]
        if permutations is None:
            # Large sets finish after one rank, so permutations are only stored for small sets.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(set_ids)
            )
            row_offsets = np.arange(len(set_ids)) * size
        else:
            row_offsets = row_offsets[active]
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each with its band index."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    keys = _mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = _mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of concatenated sets, valid only off the diagonal."""
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = parent_indices(sizes)[order]
    is_duplicate = elements[1:] == elements[:-1]
    is_first = np.append(True, ~is_duplicate)
    is_shared = ~is_first | np.append(is_duplicate, False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    width = columns[-1] + 1 if len(columns) else 0
    step = max(1, _CELLS_PER_STEP // len(sizes))
    for start in range(0, width, step):
        cells = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sizes), min(step, width - start)), np.float32)
        incidence[set_ids[cells], columns[cells] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)
