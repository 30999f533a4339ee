"""Distributed histogram-based training of gradient-boosted trees, with one Spark job per tree.

Rows are binned once and cached on the executors. Each job aggregates their residuals by leaf and
bin, and only these histograms are sent to the driver, which selects the splits.

A tree needs one job per level, so consecutive trees are pipelined: the job that finishes one tree
also adds a level to each of the following trees, using the partial predictions of the unfinished
trees before them. A tree's last level and all its values are fitted once every earlier tree is
complete, so they are based on exact residuals.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Sequence
from contextlib import closing
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    xxhash64,
    year,
)

from spokecast.models import blocks
from spokecast.models.matrix import LABEL_COLUMN
from spokecast.operators.ranking import with_running_totals
from spokecast.operators.staging import stage
from spokecast.schemas import STATION_DAY_KEY
from spokecast.session import run_concurrently
from spokecast.settings import Boosting

# Each tree runs a job, so tiny partitions only add overhead and huge ones are slow to recompute.
_FEWEST_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 4_000_000

# Rows are hashed into this many buckets per task, which are then assigned to tasks by size.
_BUCKETS_PER_TASK = 16

# With more tasks than this, histograms are pre-aggregated on the executors.
_TOTALS_PER_MERGE = 32

# Residuals are cached once per this many trees; in between, each job reapplies the newer trees.
_TREES_PER_CACHE = 8

# Every Nth cache is derived directly from the previous Nth cache to keep the RDD lineage short.
_LONGEST_LINEAGE = 12

# Every job reads all blocks, which a serialized cache would have to decompress each time.
_BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Gains within this relative tolerance are tied, so summation order cannot affect the chosen split.
_ROUNDING_TOLERANCE = 1e-9


class Tree:
    """A regression tree over binned features, with each node's sampled residual sum and row count."""

    def __init__(self, tree_index: int, boosting: Boosting) -> None:
        self.splits = [blocks.LEAF]
        self.totals = [0j]
        self.levels = 0
        # As in Spark ML, the first tree has full weight, and later trees fit the negative gradient
        # of the squared error, which is twice the residual.
        self.scale, self.weight = (
            (2.0, float(boosting.rate)) if tree_index else (1.0, 1.0)
        )
        self._boosting = boosting
        self._random = np.random.default_rng([boosting.seed % 2**64, tree_index])
        multiplier, offset = self._random.integers(2**32, size=2)
        threshold = math.ceil(boosting.row_sample * 2**32) - 1
        self.sample = np.array([multiplier | 1, offset, threshold], np.uint32)

    def leaves(self) -> list[int]:
        """Return the IDs of the leaf nodes."""
        return [node for node, split in enumerate(self.splits) if split == blocks.LEAF]

    def value(self, node: int) -> float:
        """Return a node's prediction before the tree's weight is applied."""
        return self.scale * self.totals[node].real / max(self.totals[node].imag, 1)

    def gain(self, node: int) -> float:
        """Return the reduction in target variance from a node's split."""
        _, _, left, right = self.splits[node]
        left_fraction = self.totals[left].imag / self.totals[node].imag
        return (
            left_fraction
            * (1 - left_fraction)
            * (self.value(left) - self.value(right)) ** 2
        )

    def for_tasks(self) -> tuple:
        """Return the tree in the ``(split, values)`` format used by ``blocks``."""
        split, leaves = blocks.to_nested_tree(self.splits)
        return split, self.weight * np.array(list(map(self.value, leaves)))

    def add_level(self, histogram: np.ndarray, starts: np.ndarray) -> None:
        """Split each leaf at its highest-gain cut. ``histogram`` has one row per leaf, left to right."""
        histogram = histogram[np.argsort(blocks.to_nested_tree(self.splits)[1])]
        feature_by_bin = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        left_totals = np.hstack(
            [segment.cumsum(axis=1) for segment in np.hsplit(histogram, starts[1:-1])]
        )
        right_totals = left_totals[:, starts[feature_by_bin + 1] - 1] - left_totals
        gains = (
            self._gains(left_totals, right_totals)
            * self._features(len(histogram), len(starts) - 1)[:, feature_by_bin]
        )
        best_bins = (
            gains >= gains.max(axis=1, keepdims=True) * (1 - _ROUNDING_TOLERANCE)
        ).argmax(axis=1)
        for row, (node, best_bin) in enumerate(
            zip(self.leaves(), best_bins, strict=True)
        ):
            self.totals[node] = complex(left_totals[row, -1])
            if gains[row, best_bin] > 0 and self.levels < self._boosting.depth:
                feature = int(feature_by_bin[best_bin])
                left = len(self.splits)
                self.splits[node] = (
                    feature,
                    int(best_bin - starts[feature]),
                    left,
                    left + 1,
                )
                self.splits += [blocks.LEAF, blocks.LEAF]
                self.totals += [
                    complex(left_totals[row, best_bin]),
                    complex(right_totals[row, best_bin]),
                ]
        for node, (_, _, left, right) in reversed(list(enumerate(self.splits))):
            if left >= 0:
                self.totals[node] = self.totals[left] + self.totals[right]
        self.levels += 1

    def _gains(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each cut's error reduction times its leaf's row count; 0 if invalid or negligible."""
        low_mean = low.real / np.maximum(low.imag, 1)
        mean_diff = abs(high.real / np.maximum(high.imag, 1) - low_mean)
        has_min_rows = np.minimum(low.imag, high.imag) >= self._boosting.min_leaf_rows
        return (
            low.imag
            * high.imag
            * mean_diff**2
            * (has_min_rows & (mean_diff > _ROUNDING_TOLERANCE * abs(low_mean)))
        )

    def _features(self, num_leaves: int, features: int) -> np.ndarray:
        """Sample a boolean mask of candidate split features for each leaf."""
        ranks = self._random.random((num_leaves, features)).argsort(axis=1)
        return ranks < math.ceil(self._boosting.feature_sample * features)


class _ResidualCache:
    """Persisted block RDDs whose residuals lag at most a few trees behind the ensemble."""

    def __init__(self, blocks_rdd: RDD, trees: int) -> None:
        self._caches = {0: blocks_rdd.persist(_BLOCK_STORAGE_LEVEL)}
        self._strides = [_TREES_PER_CACHE]
        while self._strides[-1] * _LONGEST_LINEAGE < trees:
            self._strides.append(self._strides[-1] * _LONGEST_LINEAGE)
        self._merges = max(
            1, math.ceil(math.log(blocks_rdd.getNumPartitions(), _TOTALS_PER_MERGE))
        )

    def totals(
        self, finished: list[tuple], growing: list[Tree], starts: np.ndarray
    ) -> list:
        """Compute each growing tree's histogram by leaf and bin in a single job over all rows."""
        num_applied, *ancestor_keys = (
            len(finished) // stride * stride for stride in self._strides
        )
        if num_applied not in self._caches:
            self._advance(finished)
        build_histogram = partial(
            blocks.totals,
            finished=finished[num_applied:],
            growing=[(*tree.for_tasks(), tree.sample) for tree in growing],
            starts=starts,
        )
        histogram = (
            self._caches[num_applied]
            .mapPartitions(build_histogram)
            .treeReduce(blocks.merged, self._merges)
        )
        for stale_key in self._caches.keys() - {num_applied, *ancestor_keys}:
            self._caches.pop(stale_key).unpersist()
        end_offsets = np.cumsum([len(tree.leaves()) for tree in growing])
        return np.vsplit(
            blocks.spread(histogram).reshape(-1, starts[-1]), end_offsets[:-1]
        )

    def _advance(self, finished: list[tuple]) -> None:
        num_finished = len(finished)
        parent_key = num_finished - max(
            stride for stride in self._strides if num_finished % stride == 0
        )
        updated_rdd = self._caches[parent_key].map(
            partial(blocks.advanced, trees=finished[parent_key:])
        )
        self._caches[num_finished] = updated_rdd.persist(_BLOCK_STORAGE_LEVEL)

    def close(self) -> None:
        for cached_rdd in self._caches.values():
            cached_rdd.unpersist()


def grow_trees(
    rows: DataFrame, input_sets: Sequence[Sequence[str]], boosting: Boosting
) -> list[tuple[list[Tree], list[np.ndarray]]]:
    """Fit an ensemble to the label for each set of input columns, returning its trees and bin edges.

    ``rows`` must not be empty. It is binned once for all sets, which are then trained concurrently.
    """
    inputs = list(dict.fromkeys(name for names in input_sets for name in names))
    cuts, num_rows = _compute_bin_edges(rows, inputs, boosting.bins)
    blocks_rdd = _build_binned_blocks(rows, inputs, cuts, num_rows)
    if len(input_sets) == 1:
        return [_fit_trees(blocks_rdd, cuts, boosting)]

    def fit_input_set(names: Sequence[str]) -> tuple:
        features = [inputs.index(name) for name in names]
        projected_rdd = blocks_rdd.map(partial(blocks.restricted, features=features))
        return _fit_trees(
            projected_rdd, [cuts[feature] for feature in features], boosting
        )

    try:
        blocks_rdd.persist(_BLOCK_STORAGE_LEVEL).count()
        return run_concurrently(
            rows.sparkSession, *(partial(fit_input_set, names) for names in input_sets)
        )
    finally:
        blocks_rdd.unpersist()


def _fit_trees(
    blocks_rdd: RDD, cuts: list[np.ndarray], boosting: Boosting
) -> tuple[list[Tree], list]:
    starts = np.cumsum([0, *(len(edges) + 1 for edges in cuts)])
    trees, finished = [], []
    with closing(_ResidualCache(blocks_rdd, boosting.trees)) as residual_cache:
        while len(finished) < boosting.trees:
            # The first tree has no shrinkage, so it must finish before any other tree starts.
            can_start_tree = len(trees) == len(finished) or (
                boosting.overlap and finished
            )
            if can_start_tree and len(trees) < boosting.trees:
                trees.append(Tree(len(trees), boosting))
            growing = trees[len(finished) :]
            for tree, histogram in zip(
                growing, residual_cache.totals(finished, growing, starts)
            ):
                tree.add_level(histogram, starts)
            if growing[0].levels >= boosting.depth:
                finished.append(growing[0].for_tasks())
    return trees, cuts


def _compute_bin_edges(
    rows: DataFrame, inputs: Sequence[str], bins: int
) -> tuple[list[np.ndarray], int]:
    """Return the bin edges of each input column and the total row count.

    Each distinct value gets its own bin if there are enough bins. Otherwise, binning is
    approximately equal-frequency.
    """
    values_df = rows.select(posexplode(array(*inputs)).alias("feature", "value"))
    counts_df = stage(values_df.groupBy("feature", "value").count())
    cumulative_df = with_running_totals(
        counts_df, ["feature"], ["value"], {"n": "count", "kinds": lit(1)}
    )
    quantile_bin_expr = f"floor((n_so_far - count / 2) / n_in_all * {bins})"
    bin_ranges = (
        cumulative_df.groupBy(
            "feature",
            expr(f"IF(kinds_in_all <= {bins}, kinds_so_far, {quantile_bin_expr})"),
        )
        .agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("sum(count) AS n"),
        )
        .collect()
    )
    cuts = []
    for feature in range(len(inputs)):
        feature_ranges = sorted(
            (row.low, row.high) for row in bin_ranges if row.feature == feature
        )
        left_max = np.array(feature_ranges)[:-1, 1]
        right_min = np.array(feature_ranges)[1:, 0]
        midpoints = left_max / 2 + right_min / 2
        cuts.append(np.where(midpoints < right_min, midpoints, left_max))
    return cuts, sum(row.n for row in bin_ranges if row.feature == 0)


def _repartition_by_task(
    rows: DataFrame, num_tasks: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by a load-balanced ``_task`` ID, colocating rows with equal keys.

    Balancing reduces skew, which matters because every job waits for its largest partition.
    """
    if num_tasks == 1:
        return rows.withColumn("_task", lit(0)).repartition(1)
    task_by_bucket = [0] * (num_tasks * _BUCKETS_PER_TASK)
    bucket_col = pmod(F.hash(*keys), len(task_by_bucket))
    load_heap = [(0, task) for task in range(num_tasks)]
    for bucket, size in sorted(
        rows.groupBy(bucket_col).count().collect(), key=lambda row: -row[1]
    ):
        load, task_by_bucket[bucket] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, task_by_bucket[bucket]))
    task_col = get(expr(f"array({', '.join(map(str, task_by_bucket))})"), bucket_col)
    return rows.withColumn("_task", task_col).repartitionById(num_tasks, "_task")


def _build_binned_blocks(
    rows: DataFrame, inputs: Sequence[str], cuts: list[np.ndarray], count: int
) -> RDD:
    """Bin the rows into an RDD of blocks.

    Row hashes are derived from the data, so a given seed selects the same samples on any cluster.
    Each station's days are colocated so that station-level features can be bundled into one column.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(count / _MOST_ROWS_PER_TASK / num_cores)
    num_tasks = min(math.ceil(count / _FEWEST_ROWS_PER_TASK), num_waves * num_cores)
    keys = [name for name in (*STATION_DAY_KEY, "hour") if name in rows.columns]
    window_keys = partition_keys = list(inputs)
    if set(STATION_DAY_KEY) <= set(keys):
        rows = rows.withColumns(
            {"_station": xxhash64("station_name"), "_year": year("date")}
        )
        window_keys = ["_station", "_year"]
        partition_keys = ["_station"]
    sort_keys = [name for name in keys if name != "station_name"]
    window = Window.partitionBy(*window_keys, "_task").orderBy(
        *sort_keys, LABEL_COLUMN, *inputs
    )
    row_number = F.row_number().over(window)
    return (
        _repartition_by_task(rows, num_tasks, partition_keys)
        .select(
            col(LABEL_COLUMN).cast("double"),
            F.hash(*window_keys, row_number).alias("draw"),
            *inputs,
        )
        .mapInArrow(partial(blocks.binned, cuts=cuts), "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
    )
