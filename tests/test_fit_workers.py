"""Tests for garbage collection overhead in Python workers, which run many short tasks per fit."""

import gc
import pickle
import weakref

import numpy as np
import pyarrow as pa

from spokecast.models import blocks, growth
from spokecast.settings import Boosting


def test_worker_gc_frees_task_objects_without_scanning_modules(spark):
    batch = pa.record_batch(
        {"label": [1.0, 2.0], "draw": [0, 1], "feature": [0.0, 1.0]}
    )
    (block_batch,) = blocks.binned([batch], [np.array([0.5])])
    tree = growth.Tree(0, Boosting(row_sample=1))
    compute_histograms = blocks.totals
    active_trees = [(*tree.for_tasks(), tree.sample)]

    def simulate_two_tasks(block):
        gc.unfreeze()
        list(compute_histograms([block], [], active_trees, np.array([0, 2])))
        cyclic_ref = type("Cyclic", (), {})
        (histograms,) = compute_histograms([block], [], active_trees, np.array([0, 2]))
        cyclic_ref = weakref.ref(cyclic_ref)
        gc.collect()
        return (
            histograms,
            cyclic_ref() is None,
            any(obj is pickle for obj in gc.get_objects()),
        )

    blocks_rdd = spark.sparkContext.parallelize(
        [pickle.loads(block_batch["block"][0].as_py())], 1
    )
    ((histograms, is_freed, scans_modules),) = blocks_rdd.map(
        simulate_two_tasks
    ).collect()
    assert blocks.spread(histograms).tolist() == [1 + 1j, 2 + 1j]
    assert is_freed
    assert not scans_modules
