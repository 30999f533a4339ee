"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest buffered chunk. A bitset-based subset-sum solver then selects
the multiset of buffered chunk lengths that best fills the remaining capacity (Gupta and Ho, 1999;
Fleszar and Hindi, 2002). Each task packs its own partition using a bounded pool of chunks, so
tokens are never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.llm.frames import sort_deterministically
from spokecast.llm.texts import MEGABYTE, release_memory, iter_text_blocks
from spokecast.llm.tokenization import TOKEN_ID_DTYPE, TextEncoder

_ID_BYTES = TOKEN_ID_DTYPE.itemsize
_BLOCK_BYTES = 48 * MEGABYTE
_PIECES_PER_BATCH = 1024
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    ``max_slack`` is the maximum padding per sequence. If whole chunks cannot meet it, for example
    when many have the same length, another chunk is split to fill the gap. Set it to ``capacity``
    to split only documents that are longer than a sequence. ``pool_tokens`` limits how many tokens
    a task buffers as packing candidates.
    """

    capacity: int = 2048
    end_id: int = 1
    max_slack: int = 8
    pool_tokens: int = 1 << 23


class DocumentChunk(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        """The number of tokens in the chunk."""
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        """Split the chunk into its first ``length`` tokens and the remainder."""
        head = self.ids[: length * _ID_BYTES]
        tail = self.ids[length * _ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return how many of each ``(length, count)`` to take for the largest total within ``capacity``.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Copies of a length are added in
    groups of 1, 2, 4 and so on (binary splitting), which can represent any count. Lengths earlier
    in the input are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for reachable_before, length, group_size in reversed(steps):
        if not (reachable_before >> total) & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


class _ChunkPool:
    """A buffer of chunks not yet assigned to a sequence, indexed by length."""

    def __init__(self, packing: PackingConfig) -> None:
        self.tokens = 0
        self._packing = packing
        self._lengths: list[int] = []
        self._pieces: dict[int, list[DocumentChunk]] = {}

    def add(self, chunk: DocumentChunk) -> None:
        if chunk.length not in self._pieces:
            insort(self._lengths, chunk.length)
        # Copy the slice so it does not keep a long document's entire buffer alive.
        chunk_copy = chunk._replace(ids=memoryview(bytes(chunk.ids)))
        self._pieces.setdefault(chunk.length, []).append(chunk_copy)
        self.tokens += chunk.length

    def next_sequence(self) -> list[DocumentChunk]:
        sequence = [self._take(self._lengths[-1])]
        remaining = self._packing.capacity - sequence[0].length
        candidates = reversed(self._lengths[: bisect_right(self._lengths, remaining)])
        counts = solve_subset_sum(
            ((length, len(self._pieces[length])) for length in candidates), remaining
        )
        sequence += [self._take(length) for length in counts.elements()]
        slack = remaining - sum(counts.elements())
        if slack > self._packing.max_slack and self.tokens:
            head, tail = self._take(self._lengths[-1]).cut(slack)
            sequence.append(head)
            self.add(tail)
        return sequence

    def _take(self, length: int) -> DocumentChunk:
        chunk = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        self.tokens -= length
        return chunk


def _pack_sequences(
    documents: Iterable[DocumentChunk], packing: PackingConfig
) -> Iterator[list[DocumentChunk]]:
    pool = _ChunkPool(packing)
    for remainder in documents:
        while remainder.length >= packing.capacity:
            full_chunk, remainder = remainder.cut(packing.capacity)
            yield [full_chunk]
        if remainder.length:
            pool.add(remainder)
        if pool.tokens >= max(packing.pool_tokens, 2 * packing.capacity):
            while pool.tokens >= max(packing.pool_tokens // 4, packing.capacity):
                yield pool.next_sequence()
    while pool.tokens:
        yield pool.next_sequence()


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[DocumentChunk]:
    encoder = None
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        encoder = encoder or TextEncoder(definition)
        for doc_id, ids in zip(
            block["doc_id"].to_pylist(), encoder.encode(block["text"])
        ):
            yield DocumentChunk(
                doc_id, len(ids) // _ID_BYTES + 1, 0, memoryview(ids + end_bytes)
            )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], definition: str, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    sequences = _pack_sequences(
        _tokenize_documents(batches, definition, packing.end_id), packing
    )
    rows = []
    for sequence_id, chunks in enumerate(
        sequences, TaskContext.get().partitionId() << 33
    ):
        offset = 0
        for chunk in chunks:
            metadata = (
                chunk.doc_id,
                chunk.start,
                chunk.length,
                chunk.doc_tokens,
                sequence_id,
                offset,
            )
            rows.append((*metadata, bytes(chunk.ids)))
            offset += chunk.length
        if len(rows) >= _PIECES_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)
            rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)
    release_memory()


def pack_documents(
    docs_df: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize ``text``, append the end token to each document, and pack the tokens into sequences.

    Returns one row per chunk: ``doc_id``, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian
    unsigned 32-bit integers. Only a partition's last sequence can exceed ``max_slack``.

    Null or empty text produces just the end token, and long documents span multiple sequences.
    Each row is treated as a separate document, even if its id is null or duplicated. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    sanitized_df = docs_df.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return sort_deterministically(sanitized_df).mapInArrow(
        partial(_pack_partition, definition=definition, packing=packing),
        from_arrow_schema(_PIECE_SCHEMA),
    )


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, chunk ``offsets`` and unpadded ``length``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which a data loader
    can batch without padding. Chunks with a null ``sequence_id``, ``offset``, ``length`` or ``ids``
    are dropped, and the rest are deduplicated. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    valid_df = chunks_df.select("sequence_id", "offset", "length", "ids").dropna()
    sequences_df = (
        valid_df.repartition("sequence_id")
        .distinct()
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list("offset")).alias("offsets"),
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        )
    )
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(capacity)
    pad_bytes = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences_df.withColumn(
        "ids", rpad("ids", (padded_length * _ID_BYTES).cast("int"), pad_bytes)
    )
