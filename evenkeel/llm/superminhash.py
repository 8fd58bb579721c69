"""Vectorized word shingle hashing and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from evenkeel.llm.batches import split_words

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_UNSET = np.iinfo(np.uint64).max
# Sized so that a batch's working arrays fit in the CPU cache.
_ELEMENTS_PER_BATCH = 12_000


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts, lower=True)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
    )[words.codes]
    ngram_hashes = [hashes]
    for offset in range(1, shingle_size):
        ngram_hashes.append(_mix64(ngram_hashes[-1][:-1]) + hashes[offset:])
    sets = []
    for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        offset = max(min(shingle_size, stop - start) - 1, 0)
        sorted_hashes = np.sort(ngram_hashes[offset][start : stop - offset])
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def compute_signatures(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute one SuperMinHash signature of `num_slots` values per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.
    Each element seeds its own permutation of the slots and generates a value in [j, j + 1) for the slot at
    rank j. An element has a low rank in only a few slots, so the slot minima come from different elements
    more often than in MinHash, which lowers the variance.
    """
    signatures = np.empty((len(sets), num_slots), np.uint64)
    sizes = np.array([len(members) for members in sets])
    # Batch sets of similar size together, since they finish at about the same rank.
    order = np.argsort(sizes)
    batch_ids = (
        sizes[order].cumsum() // _ELEMENTS_PER_BATCH + np.log2(sizes[order] + 1) // 2
    )
    for batch in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        signatures[batch] = _compute_batch_signatures(
            [sets[index] for index in batch], num_slots
        )
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots to a signed 64-bit key. Each band uses a different seed."""
    keys = np.arange(num_bands, dtype=np.uint64) * _FIRST_MULTIPLIER
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = _mix64(keys + values)
    return keys.view(np.int64)


def _compute_batch_signatures(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute signatures for a batch of sets, processing all elements one rank at a time.

    A set finishes early once all its slots are filled, since later ranks cannot produce a smaller value.
    """
    signatures = np.full((len(sets), num_slots), _UNSET)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    swaps = np.empty((0, len(elements)), np.uint16)
    for rank in range(num_slots):
        random_bits = _mix64(elements + np.uint64((rank + 1) * _INCREMENT % 2**64))
        swap_targets = (rank + ((random_bits >> 32) * (num_slots - rank) >> 32)).astype(
            np.uint16
        )
        hash_values = (random_bits & 0xFFFFFFFF) | np.uint64(rank << 32)
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + _undo_swaps(swap_targets, swaps),
            hash_values,
        )
        is_active = (signatures == _UNSET).any(axis=1)[set_ids]
        if not is_active.any():
            break
        swaps = np.vstack([swaps, swap_targets])
        if not is_active.all():
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            swaps = swaps.compress(is_active, axis=1)
    return signatures


def _undo_swaps(positions: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Return the slots at `positions` after Fisher-Yates shuffles that swapped each index i with `swaps[i]`.

    Tracing a position back through the few swaps so far avoids storing a full permutation per element.
    """
    slots = positions.copy()
    pending = np.flatnonzero((swaps == slots).any(axis=0))
    rank_limits = np.full(len(pending), len(swaps))
    ranks = np.arange(len(swaps))[:, None]
    while len(pending):
        last_swap = np.where(
            (swaps[:, pending] == slots[pending]) & (ranks < rank_limits), ranks, -1
        ).max(axis=0)
        pending = pending[last_swap >= 0]
        rank_limits = last_swap[last_swap >= 0]
        slots[pending] = rank_limits
    return slots


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MULTIPLIER
    values = (values ^ values >> 27) * _SECOND_MULTIPLIER
    return values ^ values >> 31
