"""Bit-sliced Hamming distance search within buckets, with 64 comparisons per machine word.

Fingerprints are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64
fingerprints in block ``b``. Comparing a fingerprint with a block accumulates the per-plane
differences in bit-sliced counters, and exits early once all 64 distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from spokecast.llm.texts import split_by_weight, lengths_to_run_ids, concat_ranges

_LANES = 64
_EARLY_EXIT_INTERVAL = 8
_COMPARISON_BATCH_SIZE = 1 << 14
_ALL_LANES_MASK = ~np.uint64(0)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        np.uint64
    )


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    """Return bitmasks with all lanes at or above ``start`` set."""
    return np.where(
        start < _LANES,
        _ALL_LANES_MASK << start.clip(0, _LANES - 1).astype(np.uint64),
        0,
    )


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    rejected: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the comparison index and lane of each fingerprint within ``radius`` of its query."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES_MASK * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    active_ids = np.arange(len(queries))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ -(queries >> p & 1) for p in (plane, plane + 1)
        )
        # A carry-save adder consumes two planes at a time and propagates a single carry.
        partial_sum = counters[0] ^ diff_a
        counters[0], carry = (
            partial_sum ^ diff_b,
            counters[0] & diff_a | partial_sum & diff_b,
        )
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        rejected = rejected | carry
        if (plane + 2) % _EARLY_EXIT_INTERVAL == 0:
            remaining = np.flatnonzero(rejected != _ALL_LANES_MASK)
            active_ids, queries, blocks, rejected, *counters = (
                values[remaining]
                for values in (active_ids, queries, blocks, rejected, *counters)
            )
    matched, lanes = np.nonzero(_unpack_bits(~rejected))
    return active_ids[matched], lanes


def find_close_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < bucket_ends[i]`` within Hamming ``radius``."""
    planes = _to_bit_planes(fingerprints)
    next_indices = np.arange(1, len(fingerprints) + 1)
    first_blocks = next_indices // _LANES
    last_blocks = (bucket_ends - 1) // _LANES
    block_counts = np.where(
        next_indices < bucket_ends, last_blocks - first_blocks + 1, 0
    )
    for batch in split_by_weight(block_counts, _COMPARISON_BATCH_SIZE):
        rows = lengths_to_run_ids(block_counts[batch]) + batch.start
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        offsets = blocks * _LANES
        excluded = ~_lane_mask_from(rows + 1 - offsets) | _lane_mask_from(
            bucket_ends[rows] - offsets
        )
        matched, lanes = _match_within_radius(
            planes, fingerprints[rows], blocks, excluded, radius
        )
        yield rows[matched], offsets[matched] + lanes


def find_component_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within its bucket.

    Union-find preserves connectivity with one edge per fingerprint, regardless of the number of
    close pairs.
    """
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, bucket_ends, radius):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
    return roots
