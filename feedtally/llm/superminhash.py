"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedtally.llm.batches import (
    get_utf8_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lengths_to_local_indices,
    find_run_boundaries,
    slice_by_size,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

# A signature value packs a rank into its high 32 bits and a fraction into its low 32 bits.
_LOW_32_BITS_MASK = 0xFFFFFFFF
EMPTY_SLOT = np.iinfo(np.uint64).max

# Sets of similar size need a similar number of iterations, so they are processed together in batches that fit the CPU
# cache.
ELEMENT_BATCH_SIZE = 8192


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words. A text with no words yields none.
    """
    word_hashes, text_offsets = _hash_words(pc.ascii_lower(texts))
    word_counts = np.diff(text_offsets)
    # Zero-pad between texts so that a short text's shingle does not include words from the next text.
    starts = text_offsets[:-1] + np.arange(len(texts)) * (shingle_size - 1)
    padded = np.zeros(
        len(word_hashes) + (len(texts) + 1) * (shingle_size - 1), np.uint64
    )
    padded[
        np.arange(len(word_hashes))
        + lengths_to_parent_indices(word_counts) * (shingle_size - 1)
    ] = word_hashes
    shingle_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingle_hashes = _mix64(
            shingle_hashes + padded[offset : offset + len(shingle_hashes)]
        )
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(shingle_hashes[start : start + count])
        for start, count in zip(starts, shingle_counts, strict=True)
    )
    return [hashes[find_run_boundaries(hashes)[:-1]] for hashes in sorted_hashes]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in 8-byte chunks. Return the word hashes and each text's offset into them."""
    data, offsets = get_utf8_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = starts.repeat(chunk_counts) + 8 * lengths_to_local_indices(
        chunk_counts
    )
    remaining_bytes = (ends.repeat(chunk_counts) - chunk_starts).astype(np.uint64)
    unaligned = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=(1,))
    chunks = unaligned[chunk_starts] << 64 - 8 * np.minimum(remaining_bytes, 8)
    hashes = np.add.reduceat(
        _mix64(_mix64(chunks) + remaining_bytes), lengths_to_offsets(chunk_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature of ``num_slots`` values per set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets. Each element seeds
    its own permutation of the slots and generates the value rank + fraction for the slot at each rank. Each slot keeps
    its minimum value. An element can therefore fill only one slot per rank, which reduces the variance.

    All permutations advance in lockstep. Once a set has filled every slot, no later rank can lower a value, so the set
    terminates early: a set of n elements takes O(n + num_slots * log(num_slots)) steps.
    """
    signatures = np.empty((len(sets), num_slots), np.uint64)
    sizes = np.array([len(elements) for elements in sets])
    size_order = np.argsort(sizes)
    for batch_indices in (
        size_order[batch_slice]
        for batch_slice in slice_by_size(sizes[size_order], ELEMENT_BATCH_SIZE)
    ):
        signatures[batch_indices] = _compute_signature_batch(
            np.concatenate([sets[index] for index in batch_indices]),
            sizes[batch_indices],
            num_slots,
        )
    return signatures


def _compute_signature_batch(
    elements: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    signatures = np.full((len(sizes), num_slots), EMPTY_SLOT)
    set_indices = lengths_to_parent_indices(sizes)
    active_sets = np.flatnonzero(sizes)
    permutations = None
    for rank in range(num_slots):
        random_bits = _mix64(elements + np.uint64((rank + 1) * _GAMMA % (1 << 64)))
        swap_indices = ((random_bits >> 32) * (num_slots - rank) >> 32).astype(
            np.intp
        ) + rank
        selected_slots = (
            permutations.step(rank, swap_indices) if permutations else swap_indices
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_slots + selected_slots,
            random_bits & _LOW_32_BITS_MASK | rank << 32,
        )

        has_empty_slots = signatures[active_sets].max(axis=1) == EMPTY_SLOT
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            active_mask = has_empty_slots.repeat(sizes[active_sets])
            elements = elements[active_mask]
            set_indices = set_indices[active_mask]
            swap_indices = swap_indices[active_mask]
            active_sets = active_sets[has_empty_slots]
            if permutations:
                permutations.rows = permutations.rows[active_mask]
        # Allocate permutations lazily: large sets finish at the first rank and never need them.
        permutations = permutations or _IncrementalPermutations(swap_indices, num_slots)
    return signatures


class _IncrementalPermutations:
    """Fisher-Yates shuffles of the slots, one per element, computed one step at a time."""

    def __init__(self, initial_swap_indices: np.ndarray, num_slots: int) -> None:
        self.slots = np.tile(
            np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)),
            len(initial_swap_indices),
        )
        self.rows = np.arange(len(initial_swap_indices)) * num_slots
        self.step(0, initial_swap_indices)

    def step(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        flat_indices = self.rows + swap_indices
        selected_slots = self.slots[flat_indices]
        self.slots[flat_indices] = self.slots[self.rows + rank]
        return selected_slots


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH bucket key for each signature and band by hashing the band's number and values."""
    keys = np.tile(
        _mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = _mix64(keys + values)
    return keys.view(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31
