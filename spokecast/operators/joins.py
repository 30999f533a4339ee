"""Size-aware joins and group splits for tables whose size is not known in advance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    ceil,
    col,
    collect_list,
    conv,
    explode,
    forall,
    getbit,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from spokecast.operators.staging import get_staged_size, stage, stage_with_metrics

BROADCAST_BYTES_CONF = "spark.spokecast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

GROUP_VALUES_CONF = "spark.spokecast.maxGroupValues"
DEFAULT_GROUP_VALUES = 250_000

# A hot key is salted into splits of at most a quarter of an average shuffle partition.
_SPLITS_PER_PARTITION = 4

# The Bloom filter is built from Spark bitmaps. Its false positive rate is 2% at the max bits per key.
_BLOOM_BITMAP_BITS = 1 << 15
_FEWEST_BITS_PER_KEY, _MOST_BITS_PER_KEY = 2, 10
_BLOOM_NUM_HASHES = 3


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join, avoiding a shuffle of ``facts`` when possible.

    ``lookup`` is staged, measured, and broadcast if it is within the size limit. Otherwise both
    sides are shuffled. If ``facts`` may be skewed, pass columns that vary within a join key as
    ``salt_by``: hot keys are then detected and salted across tasks. The salt is a deterministic
    hash, so a retried task sends each row to the same partition.
    """
    lookup = stage(lookup)
    if _can_broadcast(lookup):
        return facts.join(broadcast(lookup), _normalize_join_keys(on), how)
    return shuffle_join(facts, lookup, on, how, salt_by)


def shuffle_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join like ``lookup_join`` but skip the size check, for a lookup that grows with ``facts``."""
    # Force a sort-merge join because Spark's size estimate may be far below the actual size.
    keys = _normalize_join_keys(on)
    lookup = lookup.hint("merge")
    if not salt_by:
        return facts.join(lookup, keys, how)
    salt_col = unique_column_name("_salt", facts, lookup)
    salt_count = _salt_count_per_key(facts, keys)
    facts = facts.withColumn(salt_col, pmod(F.hash(*salt_by), salt_count))
    lookup = lookup.withColumn(salt_col, explode(sequence(lit(0), salt_count - 1)))
    return facts.join(lookup, [*keys, salt_col], how).drop(salt_col)


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column in ``tables``, ignoring case."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def bloom_anti_join(
    facts: DataFrame, lookup: DataFrame, on: str, salt_by: Sequence[str] = ()
) -> DataFrame:
    """Run an anti ``lookup_join`` optimized for large rows that are mostly unmatched.

    If the lookup is too large to broadcast, a Bloom filter of its keys may still fit the limit.
    Rows that the filter rules out skip the shuffle, and a second scan shuffles only the rest.
    """
    lookup = stage(lookup)
    num_keys = get_staged_size(lookup).rows
    max_bitmaps = 8 * _get_broadcast_limit(lookup) // _BLOOM_BITMAP_BITS
    num_bitmaps = min(
        max_bitmaps, math.ceil(num_keys * _MOST_BITS_PER_KEY / _BLOOM_BITMAP_BITS)
    )
    if (
        _can_broadcast(lookup)
        or num_bitmaps * _BLOOM_BITMAP_BITS < num_keys * _FEWEST_BITS_PER_KEY
    ):
        return lookup_join(facts, lookup, on, "left_anti", salt_by)

    join_key = col(on).try_cast(facts.schema[on].dataType)
    index_col = unique_column_name("_number", facts)
    bitmap_col = unique_column_name("_bitmap", facts)
    bitmap_index = pmod(xxhash64(join_key), num_bitmaps).alias(index_col)
    bits = array(
        *(
            pmod(xxhash64(join_key, lit(n)), _BLOOM_BITMAP_BITS)
            for n in range(_BLOOM_NUM_HASHES)
        )
    )
    bloom_filter = lookup.select(bitmap_index, explode(bits).alias("bit")).groupBy(
        index_col
    )
    bloom_filter = bloom_filter.agg(bitmap_construct_agg("bit").alias(bitmap_col))

    def is_bit_set(bit: Column) -> Column:
        byte = substring(bitmap_col, shiftright(bit, 3).cast("int") + 1, 1)
        return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1

    with_bitmap = facts.select("*", bitmap_index).join(
        broadcast(stage(bloom_filter)), index_col, "left"
    )
    is_hit = col(bitmap_col).isNotNull() & forall(bits, is_bit_set)
    misses, hits = (
        with_bitmap.filter(condition).drop(index_col, bitmap_col)
        for condition in (~is_hit, is_hit)
    )
    return shuffle_join(hits, lookup, on, "left_anti", salt_by).unionByName(misses)


def fan_out_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup_join`` in which a row of ``facts`` may match very many lookup rows.

    The cost depends on the number of matches rather than the size of ``facts``, and a scan would
    leave a hot key entirely to the task that reads it. Matching rows are therefore repartitioned
    by ``salt_by`` first, even for a broadcast join.
    """
    lookup = stage(lookup)
    if _can_broadcast(lookup):
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        facts = lookup_join(facts, lookup, on, "left_semi").repartition(
            num_partitions, *salt_by
        )
    return lookup_join(facts, lookup, on, salt_by=salt_by)


def _get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def _can_broadcast(staged_df: DataFrame) -> bool:
    return get_staged_size(staged_df).bytes <= _get_broadcast_limit(staged_df)


def _salt_count_per_key(facts: DataFrame, keys: list[str]) -> Column:
    """Return the salt count for each row's key: a power of two that scales with its row share.

    Only the hashes of keys larger than one split are collected, so their number is bounded by the
    total number of splits regardless of the data.
    """
    # Cast so that equal keys hash the same on both sides, even if their numeric types differ.
    key_hash = xxhash64(
        *(col(name).try_cast(facts.schema[name].dataType) for name in keys)
    )
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts, metrics = stage_with_metrics(
        facts.groupBy(key_hash.alias("key")).count(), all=F.sum("count")
    )
    rows_per_split = max(
        1, (metrics["all"] or 0) / (num_partitions * _SPLITS_PER_PARTITION)
    )
    hot_keys = (
        key_counts.filter(col("count") > rows_per_split)
        .groupBy(ceil(log2(col("count") / rows_per_split)))
        .agg(collect_list("key"))
    )
    salt_count = lit(1)
    for exponent, hashes in hot_keys.collect():
        salt_count = when(key_hash.isin(hashes), 2**exponent).otherwise(salt_count)
    return salt_count


def get_max_group_size(spark: SparkSession) -> int:
    """Return the maximum number of values from one group that a single task may process."""
    return int(spark.conf.get(GROUP_VALUES_CONF, str(DEFAULT_GROUP_VALUES)))


def split_by_group_size(
    rows: DataFrame, group_sizes: DataFrame, salt_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups within the size limit and oversized groups (None if there are none).

    ``group_sizes`` holds the group columns and each group's ``count``.
    """
    hot_keys = stage(
        group_sizes.filter(col("count") > get_max_group_size(rows.sparkSession)).drop(
            "count"
        )
    )
    if not get_staged_size(hot_keys).rows:
        return rows, None
    return (
        lookup_join(rows, hot_keys, hot_keys.columns, "left_anti", salt_by),
        lookup_join(rows, hot_keys, hot_keys.columns, "left_semi", salt_by),
    )
