"""Multi-stage shuffle of packed n-grams from document blocks to shards, and of results back.

A cell holds one block's packed n-grams for a range of shards. Block and shard counts both grow with
the corpus, so an all-to-all shuffle would eventually degrade to one n-gram per cell. Each block
therefore targets a bounded number of shard ranges. While a range spans multiple shards, a relay
stage merges the cells of ``fan_out`` adjacent blocks and repartitions them into ranges ``fan_out``
times narrower. Cell size stays roughly constant, and each relay stage costs one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.llm.ngram_records import ShardRouter, pack_by_group, sum_by_key, unpack
from spokecast.llm.texts import index_words, iter_text_blocks

# ``packed`` holds a block's n-grams for a shard range, or their lookup results. Rows with a null
# ``packed`` carry the block's document ids and pass through every stage unchanged.
_CELL_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.int64(),
        "packed": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)

Cell = dict[str, Any]
CellTransform = Callable[[list[Cell]], Iterable[Cell]]


def _runs(
    batches: Iterator[pa.RecordBatch], max_run_bytes: int
) -> Iterator[list[Cell]]:
    """Group consecutive rows with the same ``key`` into runs of up to about ``max_run_bytes``."""
    run, buffered_bytes = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            row_bytes = len(row["packed"]) if row["packed"] else 8 * len(row["doc_ids"])
            if run and (
                row["key"] != run[0]["key"]
                or buffered_bytes + row_bytes > max_run_bytes
            ):
                yield run
                run, buffered_bytes = [], 0
            run.append(row)
            buffered_bytes += row_bytes
    if run:
        yield run


def shuffle_cells(
    cells_df: DataFrame, key_expr: str, transform: CellTransform, max_run_bytes: int
) -> DataFrame:
    """Shuffle cells by the SQL expression ``key_expr`` and apply ``transform`` to each group.

    ``transform`` must not assume it receives all cells for a key in one call. This bounds its
    memory use and lets Spark split skewed keys.
    """

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, max_run_bytes):
            rows = [row for row in run if not row["packed"]]
            if payload_cells := [row for row in run if row["packed"]]:
                rows += transform(payload_cells)
            yield pa.RecordBatch.from_pylist(rows, _CELL_SCHEMA)

    return (
        cells_df.withColumn("key", expr(key_expr))
        .hint("rebalance", "key")
        .sortWithinPartitions("key")
        .mapInArrow(transform_partition, from_arrow_schema(_CELL_SCHEMA))
    )


class RoutingTree(NamedTuple):
    """Shuffle plan to a router's shards, branching ``fan_out`` ways at each block and relay."""

    router: ShardRouter
    block_bytes: int
    fan_out: int
    relays: int

    @classmethod
    def of(cls, router: ShardRouter, block_bytes: int, max_fan_out: int) -> RoutingTree:
        """Build a tree that reaches all shards with the fewest relays and a uniform fan-out."""
        hops = next(hops for hops in count(1) if max_fan_out**hops >= router.shards)
        min_fan_out = math.floor(router.shards ** (1 / hops))
        fan_out = next(
            width for width in count(min_fan_out) if width**hops >= router.shards
        )
        return cls(router, block_bytes, fan_out, hops - 1)

    def to_shards(self, docs_df: DataFrame, by_text: bool) -> DataFrame:
        """Count the n-grams of all documents and return cells that each target one ``shard``.

        With ``by_text``, counts are per document and each block's document ids are passed through.
        """
        cells_df = docs_df.mapInArrow(
            partial(self._send, by_text=by_text), from_arrow_schema(_CELL_SCHEMA)
        )
        for relays_left in reversed(range(self.relays)):
            relay = partial(
                self._relay, span=self.fan_out**relays_left, by_text=by_text
            )
            key_expr = f"struct(shard, block DIV {self.fan_out} AS block)"
            cells_df = shuffle_cells(cells_df, key_expr, relay, self.block_bytes)
        return cells_df

    def to_blocks(self, results_df: DataFrame) -> DataFrame:
        """Route results back to their blocks. Payload row 0 is the document index; the rest are sums."""
        for _ in range(self.relays):
            key_expr = f"struct(shard DIV {self.fan_out} AS shard, block)"
            results_df = shuffle_cells(
                results_df, key_expr, self._relay_back, self.block_bytes
            )
        return results_df

    def _send(
        self, batches: Iterator[pa.RecordBatch], by_text: bool
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        span = self.fan_out**self.relays
        # Each task has only a few blocks, so assign consecutive block ids across adjacent tasks.
        for block_id, block in zip(
            count(partition_id, 1 << 32), iter_text_blocks(batches, self.block_bytes)
        ):
            cells = self.router.cells(
                index_words(block["text"], lower=True), span, by_text
            )
            rows = [
                {"shard": shard, "block": block_id, "packed": packed}
                for shard, packed in cells
            ]
            if by_text:
                shard, doc_ids = (
                    partition_id % self.router.shards,
                    block["doc_id"].to_pylist(),
                )
                rows.append({"shard": shard, "block": block_id, "doc_ids": doc_ids})
            yield pa.RecordBatch.from_pylist(rows, _CELL_SCHEMA)

    def _relay(self, cells: list[Cell], span: int, by_text: bool) -> Iterator[Cell]:
        """Merge adjacent blocks, encoding ``block % fan_out`` in each document index."""
        payloads = [unpack(cell["packed"]) for cell in cells]
        if by_text:
            for payload, cell in zip(payloads, cells):
                payload[-2] = payload[-2] * self.fan_out + cell["block"] % self.fan_out
        rows = sum_by_key(*np.vsplit(np.hstack(payloads), [-1]))
        range_ids = self.router.shards_of(rows[: self.router.order]) // span
        for shard, packed in pack_by_group(range_ids, rows):
            yield {
                "shard": shard,
                "block": cells[0]["block"] // self.fan_out,
                "packed": packed,
            }

    def _relay_back(self, cells: list[Cell]) -> Iterator[Cell]:
        """Sum a merged block's results over a shard range and split them by source block."""
        rows = sum_by_key(
            *np.vsplit(np.hstack([unpack(cell["packed"]) for cell in cells]), [1])
        )
        rows[0], block_offsets = np.divmod(rows[0], self.fan_out)
        shard = cells[0]["shard"] // self.fan_out
        first_block = cells[0]["block"] * self.fan_out
        for block_offset, packed in pack_by_group(block_offsets, rows):
            yield {
                "shard": shard,
                "block": first_block + block_offset,
                "packed": packed,
            }
