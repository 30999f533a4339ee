"""Executor-side operations on blocks of rows: binning, tree traversal and histogram aggregation.

A block is ``(residuals, row_hashes, bundles, runs)``, where a row's hash determines which trees
sample it. A tree is ``(split, values)``: its root as returned by ``to_nested_tree``, and its leaf
values from left to right. Histogram cells are complex numbers, so a single addition accumulates
both the residual sum (real part) and the row count (imaginary part).

This module is pickled by value for the executors and must not import the package.
"""

from __future__ import annotations

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = (-1, 0, -1, -1)

# Rows are bundled and aggregated per block, and processed in slices that fit in the CPU cache.
_BLOCK_ROWS, _SLICE_ROWS = 400_000, 32_000

# Approximate cost of one bin combination in a bundle, in rows: a base cost plus a per-feature cost.
_ROWS_PER_COMBINATION, _ROWS_PER_MEMBER = 600, 20
_MOST_COMBINATIONS = 2048

# Trees are aggregated in one batch as long as they divide the rows into at most this many groups.
_MAX_GROUPS = 64

# Filtering out a group is only worthwhile if it skips at least this fraction of a block.
_MIN_SAVINGS_FRACTION = 0.25

# Consecutive trees share many splits, so recent split results are cached as one bit per row.
_MAX_CACHED_SPLITS = 256

# Just below the upper limit of the C allocator's dynamic mmap threshold.
_REUSED_BYTES = 31 * 2**20

# Far more objects than a single task brings in, but fewer than a worker's loaded modules hold.
_MAX_SEARCHED_OBJECTS = 20_000


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[np.ndarray]]:
    """Yield column arrays of ``size`` rows, merging a short remainder into the last block."""
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffered = table if buffered is None else pa.concat_tables([buffered, table])
        while len(buffered) >= 1.5 * size:
            yield [column.to_numpy() for column in buffered.slice(0, size).columns]
            buffered = buffered.slice(size)
    if buffered:
        yield [column.to_numpy() for column in buffered.columns]


def binned(
    batches: Iterable[pa.RecordBatch], cuts: Sequence
) -> Iterator[pa.RecordBatch]:
    """Bin rows of (label, row hash, features) and yield them as pickled blocks."""
    for labels, row_hashes, *columns in _iter_blocks(batches, _BLOCK_ROWS):
        if not np.isfinite(labels).all():
            raise ValueError("Training labels must not be null, NaN or infinite")
        bins = [
            _downcast(np.searchsorted(*pair))
            for pair in zip(cuts, columns, strict=True)
        ]
        block = (
            labels,
            row_hashes.astype(np.uint32),
            _bundle_features(bins),
            _runs(bins),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _downcast(array: np.ndarray) -> np.ndarray:
    return array.astype(np.min_scalar_type(array.max(initial=0)))


def _find_change_points(bins: np.ndarray) -> np.ndarray:
    return np.flatnonzero(bins[1:] != bins[:-1]) + 1


def _runs(columns: list[np.ndarray]) -> dict[int, tuple]:
    """Run-length encode features that rarely change between rows, as ``(bins, run lengths)``."""
    runs = {}
    for feature, bins in enumerate(columns):
        run_starts = np.append(0, _find_change_points(bins))
        if 32 * len(run_starts) <= len(bins):
            runs[feature] = bins[run_starts], _downcast(
                np.diff(run_starts, append=len(bins))
            )
    return runs


def _bundle_features(columns: list[np.ndarray]) -> list[tuple]:
    """Dictionary-encode features with few bin combinations into shared columns, aggregated once each.

    A bundle is ``(codes, members)``: each row's combination code, and a code-to-bin lookup table
    per feature. Features are greedily assigned where they add the least cost, starting with those
    that change least often.
    """

    def estimate_cost(cardinality: int, num_features: int) -> int:
        return len(columns[0]) + cardinality * (
            _ROWS_PER_COMBINATION + _ROWS_PER_MEMBER * num_features
        )

    bundles = []
    for feature, bins in sorted(
        enumerate(columns), key=lambda item: len(_find_change_points(item[1]))
    ):
        num_bins = int(bins.max()) + 1
        min_cost, best = estimate_cost(num_bins, 1), None
        for index, (codes, members) in enumerate(bundles):
            if max(_bundle_cardinality(members), num_bins) > _MOST_COMBINATIONS:
                continue
            joint_codes = codes * num_bins + bins
            is_present = np.bincount(joint_codes) > 0
            distinct = np.flatnonzero(is_present)
            added_cost = estimate_cost(len(distinct), len(members) + 1) - estimate_cost(
                _bundle_cardinality(members), len(members)
            )
            if len(distinct) <= _MOST_COMBINATIONS and added_cost < min_cost:
                min_cost = added_cost
                best = (index, members, joint_codes, is_present, distinct)
        if best is None:
            bundles.append(
                (bins.astype(np.intp), {feature: _downcast(np.arange(num_bins))})
            )
        else:
            index, members, joint_codes, is_present, distinct = best
            members = {
                member: table[distinct // num_bins] for member, table in members.items()
            }
            members[feature] = _downcast(distinct % num_bins)
            bundles[index] = (np.cumsum(is_present) - 1)[joint_codes], members
    return [(_downcast(codes), members) for codes, members in bundles]


def _bundle_cardinality(members: dict[int, np.ndarray]) -> int:
    """Return the number of bin combinations in a bundle."""
    return len(next(iter(members.values())))


def restricted(block: tuple, features: Sequence[int]) -> tuple:
    """Project the block onto the given features, reindexing them in that order."""

    def reindex(by_feature: dict) -> dict:
        return {
            new: by_feature[old]
            for new, old in enumerate(features)
            if old in by_feature
        }

    residuals, row_hashes, bundles, runs = block
    selected_bundles = []
    for codes, members in bundles:
        if len(members := reindex(members)) == 1:
            # A single-feature bundle uses the bin indices directly as its codes.
            ((feature, bins),) = members.items()
            selected_bundles.append(
                (bins[codes], {feature: _downcast(np.arange(int(bins.max()) + 1))})
            )
        elif members:
            selected_bundles.append((codes, members))
    return residuals, row_hashes, selected_bundles, reindex(runs)


def _make_bin_getter(
    bundles: list[tuple], runs: dict[int, tuple]
) -> Callable[[int], np.ndarray]:
    """Return a function that lazily decodes and caches a feature's bin indices."""
    bundle_by_feature = {feature: bundle for bundle in bundles for feature in bundle[1]}

    @cache
    def get_bins(feature: int) -> np.ndarray:
        if feature in runs:
            return np.repeat(*runs[feature])
        codes, members = bundle_by_feature[feature]
        return codes if len(members) == 1 else _batched_lookup(members[feature], codes)

    return get_bins


def _batch_slices(count: int) -> list[slice]:
    return [slice(start, start + _SLICE_ROWS) for start in range(0, count, _SLICE_ROWS)]


def _batched_lookup(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [_lookup(table, indices[rows]) for rows in _batch_slices(len(indices))]
    )


def _lookup(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in range, and wrap mode is twice as fast as bounds checking.
    return table.take(indices, mode="wrap")


def to_nested_tree(
    splits: Sequence[tuple], node: int = 0
) -> tuple[tuple | None, list[int]]:
    """Convert flat ``(feature, cut, left, right)`` nodes to a nested tree and its leaf IDs.

    Leaf IDs are ordered from left to right. A split becomes
    ``(feature, cut, left leaf count, left subtree, right subtree)`` and a leaf becomes None.
    """
    feature, cut, left, right = splits[node]
    if left < 0:
        return None, [node]
    (left_tree, left_leaves), (right_tree, right_leaves) = to_nested_tree(
        splits, left
    ), to_nested_tree(splits, right)
    return (
        feature,
        cut,
        len(left_leaves),
        left_tree,
        right_tree,
    ), left_leaves + right_leaves


def _make_leaf_finder(column: Callable[[int], np.ndarray], count: int) -> Callable:
    """Return a function that maps a tree's root to the leaf index of each of ``count`` rows.

    Row sets are stored as bitmaps, so a single byte operation routes eight rows through a node.
    """
    all_rows = np.packbits(np.ones(count, bool))

    @lru_cache(_MAX_CACHED_SPLITS)
    def evaluate_split(feature: int, cut: float) -> np.ndarray:
        return np.packbits(column(feature) > cut)

    def find_leaves(root: tuple | None) -> np.ndarray:
        # Each row holds the index of its node's leftmost leaf, which only changes on a right branch.
        bit_planes = {}
        stack = [(root, 0, all_rows)] if root else []
        while stack:
            (feature, cut, num_left_leaves, left, right), first_leaf, row_mask = (
                stack.pop()
            )
            goes_right = row_mask & evaluate_split(feature, cut)
            flipped_bits = first_leaf ^ (first_leaf + num_left_leaves)
            for bit in range(flipped_bits.bit_length()):
                if flipped_bits >> bit & 1:
                    bit_planes[bit] = (
                        bit_planes[bit] ^ goes_right
                        if bit in bit_planes
                        else goes_right
                    )
            if left:
                stack.append((left, first_leaf, row_mask ^ goes_right))
            if right:
                stack.append((right, first_leaf + num_left_leaves, goes_right))
        leaf_indices = np.zeros(
            count, np.min_scalar_type(1 << max(bit_planes, default=0))
        )
        for bit in range(max(bit_planes, default=-1), -1, -1):
            leaf_indices += leaf_indices
            leaf_indices |= np.unpackbits(bit_planes[bit], count=count)
        return leaf_indices

    return find_leaves


def _subtract_leaf_values(
    residuals: np.ndarray, values: np.ndarray, leaf_indices: np.ndarray
) -> None:
    for rows in _batch_slices(len(residuals)):
        residuals[rows] -= _lookup(values, leaf_indices[rows])


def _subtract_tree_predictions(
    residuals: np.ndarray, trees: Sequence[tuple], find_leaves: Callable
) -> np.ndarray:
    residuals = residuals.copy()
    for split, values in trees:
        _subtract_leaf_values(residuals, values, find_leaves(split))
    return residuals


def advanced(block: tuple, trees: Sequence[tuple]) -> tuple:
    """Return the block with the trees' predictions subtracted from its residuals."""
    residuals, row_hashes, bundles, runs = block
    find_leaves = _make_leaf_finder(_make_bin_getter(bundles, runs), len(row_hashes))
    return (
        _subtract_tree_predictions(residuals, trees, find_leaves),
        row_hashes,
        bundles,
        runs,
    )


def _batch_trees(growing: Sequence[tuple]) -> list[list[tuple]]:
    """Split the growing trees into consecutive batches, starting from the last (smallest) trees."""
    tree_batches = []
    for tree in reversed(growing):
        if tree_batches and _count_groups([tree, *tree_batches[0]]) <= _MAX_GROUPS:
            tree_batches[0].insert(0, tree)
        else:
            tree_batches.insert(0, [tree])
    return tree_batches


def _count_groups(tree_batch: Sequence[tuple]) -> int:
    """Count the possible combinations of leaf and sample membership across a batch of trees."""
    return math.prod(2 * len(values) for _, values, _ in tree_batch)


def _assign_group_ids(
    tree_batch: Sequence[tuple], row_hashes: np.ndarray, find_leaves: Callable
) -> np.ndarray:
    """Return each row's group ID, which encodes its leaf and sample membership in every tree."""
    group_ids = np.zeros(len(row_hashes), np.min_scalar_type(_count_groups(tree_batch)))
    for split, values, (multiplier, offset, threshold) in tree_batch:
        sample_hashes = row_hashes * multiplier
        sample_hashes += offset
        group_ids *= len(values)
        group_ids += find_leaves(split)
        group_ids += group_ids
        group_ids += (sample_hashes <= threshold).view(np.uint8)
    return group_ids


def _predicted(tree_batch: Sequence[tuple]) -> np.ndarray:
    """Return the summed prediction of a batch of trees for each group."""
    predictions = np.zeros(1)
    for _, values, _ in tree_batch:
        predictions = (predictions[:, None] + values.repeat(2)).ravel()
    return predictions


def _choose_group_to_skip(group_ids: np.ndarray) -> int | None:
    """Return a group large enough to be worth skipping, if any. The choice does not affect results."""
    largest_group = int(np.bincount(group_ids[:: len(group_ids) // 1000 + 1]).argmax())
    num_rows = np.count_nonzero(group_ids == largest_group)
    return (
        largest_group
        if num_rows >= max(_SLICE_ROWS, _MIN_SAVINGS_FRACTION * len(group_ids))
        else None
    )


def _aggregate_by_leaf(
    histogram: np.ndarray, tree_batch: Sequence[tuple]
) -> Iterator[np.ndarray]:
    """Roll up a batch's per-group histogram into per-leaf histograms of each tree's sampled rows.

    A tree's prediction is constant within a group, so the residual sums for the next tree can be
    derived from the row counts.
    """
    (_, values, _), *remaining_trees = tree_batch
    histogram = histogram.reshape(len(values), 2, -1, histogram.shape[-1])
    yield histogram[:, 1].sum(axis=1)
    if remaining_trees:
        histogram = histogram.sum(axis=1)
        histogram.real -= values[:, None, None] * histogram.imag
        yield from _aggregate_by_leaf(histogram.sum(axis=0), remaining_trees)


def _build_group_histograms(
    residuals: np.ndarray,
    group_ids: np.ndarray,
    count: int,
    bundles: list[tuple],
    skipped_group: int | None,
) -> list[np.ndarray]:
    """Build a histogram by group and bin combination for each bundle, excluding ``skipped_group``."""
    histograms = [
        np.zeros((count, _bundle_cardinality(members)), complex)
        for _, members in bundles
    ]
    widths = [
        np.min_scalar_type(histogram.size).type(histogram.shape[1])
        for histogram in histograms
    ]
    selected_rows = (
        None if skipped_group is None else np.flatnonzero(group_ids != skipped_group)
    )

    def take_rows(column: np.ndarray, rows: slice) -> np.ndarray:
        return (
            column[rows]
            if selected_rows is None
            else _lookup(column, selected_rows[rows])
        )

    weight_buffer = np.full(_SLICE_ROWS, 1j)
    index_buffer = np.empty(_SLICE_ROWS, np.intp)
    for rows in _batch_slices(
        len(group_ids if selected_rows is None else selected_rows)
    ):
        slice_ids = take_rows(group_ids, rows)
        ids_by_dtype = {
            dtype: slice_ids.astype(dtype)
            for dtype in {width.dtype for width in widths}
        }
        weights = weight_buffer[: len(slice_ids)]
        cell_indices = index_buffer[: len(slice_ids)]
        weights.real = take_rows(residuals, rows)
        for histogram, width, (codes, _) in zip(histograms, widths, bundles):
            cell_indices[:] = ids_by_dtype[width.dtype] * width + take_rows(codes, rows)
            np.add.at(histogram.ravel(), cell_indices, weights)
    return histograms


def _build_leaf_histograms(
    residuals: np.ndarray,
    row_hashes: np.ndarray,
    bundles: list[tuple],
    find_leaves: Callable,
    growing: Sequence[tuple],
) -> Iterator[np.ndarray]:
    """Yield a histogram by leaf and bin combination for each bundle. Mutates ``residuals``.

    Only the last batch of trees has to scan every row. An earlier batch can skip its largest group
    and recover it by histogram subtraction: take the next batch's totals, add this batch's
    predictions back, and subtract the other groups.
    """
    tree_batches = _batch_trees(growing)
    batch_results = []
    for tree_batch in tree_batches:
        group_ids = _assign_group_ids(tree_batch, row_hashes, find_leaves)
        predictions = _predicted(tree_batch)
        skipped_group = (
            None if tree_batch is tree_batches[-1] else _choose_group_to_skip(group_ids)
        )
        histograms = _build_group_histograms(
            residuals, group_ids, len(predictions), bundles, skipped_group
        )
        batch_results.append((histograms, predictions, skipped_group))
        if tree_batch is not tree_batches[-1]:
            _subtract_leaf_values(residuals, predictions, group_ids)
    for (next_histograms, _, _), (histograms, predictions, skipped_group) in pairwise(
        reversed(batch_results)
    ):
        if skipped_group is not None:
            for histogram, next_histogram in zip(histograms, next_histograms):
                histogram[skipped_group] = next_histogram.sum(axis=0) - histogram.sum(
                    axis=0
                )
                histogram[skipped_group] += (predictions[:, None] * histogram.imag).sum(
                    axis=0
                )
    for bundle_histograms in zip(*(histograms for histograms, _, _ in batch_results)):
        yield np.vstack(
            [
                by_leaf
                for pair in zip(bundle_histograms, tree_batches)
                for by_leaf in _aggregate_by_leaf(*pair)
            ]
        )


def totals(
    blocks: Iterable[tuple],
    finished: Sequence[tuple],
    growing: Sequence[tuple],
    starts: np.ndarray,
) -> Iterator[tuple]:
    """Aggregate the blocks into one sparse histogram by leaf of the growing trees and by bin.

    Bins are indexed consecutively across features, with each feature's offset in ``starts``. A
    growing tree carries its sampling parameters as a third element. Its histogram covers only the
    sampled rows, using the residuals after the finished trees and the growing trees before it.
    """
    # Freeing an array this large makes the allocator retain its pages between blocks.
    np.empty(_REUSED_BYTES, np.uint8)
    # Workers run garbage collection after every task; freeze to avoid rescanning loaded modules.
    if len(gc.get_objects()) > _MAX_SEARCHED_OBJECTS:
        gc.freeze()
    leaf_offsets = (
        np.arange(sum(len(values) for _, values, _ in growing))[:, None] * starts[-1]
    )
    histogram = np.zeros(len(leaf_offsets) * starts[-1], complex)
    for residuals, row_hashes, bundles, runs in blocks:
        find_leaves = _make_leaf_finder(
            _make_bin_getter(bundles, runs), len(row_hashes)
        )
        residuals = _subtract_tree_predictions(residuals, finished, find_leaves)
        bundle_histograms = _build_leaf_histograms(
            residuals, row_hashes, bundles, find_leaves, growing
        )
        for bundle_histogram, (_, members) in zip(bundle_histograms, bundles):
            for feature, bins in members.items():
                np.add.at(
                    histogram,
                    (leaf_offsets + (starts[feature] + bins)).ravel(),
                    bundle_histogram.ravel(),
                )
    yield _pack_histogram(histogram)


def _pack_histogram(histogram: np.ndarray) -> tuple:
    is_nonempty = histogram.imag > 0
    cells = histogram[is_nonempty]
    return (
        len(histogram),
        np.packbits(is_nonempty),
        cells.real.copy(),
        _downcast(cells.imag.astype(int)),
    )


def spread(histogram: tuple | np.ndarray) -> np.ndarray:
    """Return a result of ``totals`` or ``merged`` as a dense histogram."""
    return (
        merged(np.zeros(histogram[0], complex), histogram)
        if isinstance(histogram, tuple)
        else histogram
    )


def merged(some: tuple | np.ndarray, more: tuple | np.ndarray) -> np.ndarray:
    """Sum two histograms returned by ``totals`` or this function. May mutate the first."""
    histogram = spread(some)
    if not isinstance(more, tuple):
        return histogram + more
    _, nonempty_mask, sums, counts = more
    np.add.at(
        histogram,
        np.flatnonzero(np.unpackbits(nonempty_mask).view(bool)),
        sums + 1j * counts,
    )
    return histogram


def errors(
    batches: Iterable[pa.RecordBatch], trees: Sequence[tuple]
) -> Iterator[pa.RecordBatch]:
    """Sum the squared and absolute errors after each tree, given rows of (label, features)."""
    for residuals, *columns in _iter_blocks(batches, 2 * _SLICE_ROWS):
        records = []
        find_leaves = _make_leaf_finder(columns.__getitem__, len(residuals))
        for tree_index, (split, values) in enumerate(trees):
            residuals = residuals - _lookup(values, find_leaves(split))
            error_sums = {
                "squared": np.square(residuals).sum(),
                "absolute": abs(residuals).sum(),
            }
            records.append({"tree": tree_index, "n": len(residuals), **error_sums})
        yield pa.RecordBatch.from_pylist(records)
