"""Top-k, rank, lag and running total operators that avoid sending a large group to one task.

Ranks and running totals range-partition the rows into evenly sized slices, compute within each
slice, and add an offset from the group's preceding slices. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from spokecast.operators.joins import lookup_join, shuffle_join, split_by_group_size
from spokecast.operators.staging import stage

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every input partition before the shuffle, so a group's task sees at
    most ``k`` rows from each. This only holds for ``k`` up to 1000; beyond that use ``with_rank``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> list[Any]:
    """Return the upper bounds of up to ``num_ranges`` even ranges of a column's distinct values."""
    partitioned = (
        df.select(column).dropna().distinct().repartitionByRange(num_ranges, column)
    )
    upper_bounds = partitioned.groupBy(spark_partition_id()).agg(
        F.max(column).alias("last")
    )
    return sorted(row.last for row in upper_bounds.collect())


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, rank_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group as ``rank_col``."""
    return with_rank_and_slice(df, group_cols, order, rank_col).drop("_slice")


def with_rank_and_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    rank_col: str,
    store: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Rank like ``with_rank`` and add ``_slice``, the ID of each row's range partition.

    ``store`` receives the sorted rows, with ``_slice`` and a monotonically increasing ``_row``,
    and returns them materialized.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    # Materialize the partition and row IDs, which a recomputation could assign differently.
    sliced = store(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    slice_stats = sliced.groupBy("_slice", *group_cols).agg(
        count("*").alias("_length"), F.max("_row").alias("_last_row")
    )
    last_rank = F.sum("_length").over(Window.partitionBy(*group_cols).orderBy("_slice"))
    offsets = slice_stats.select(
        "_slice", *group_cols, (last_rank - col("_last_row")).alias("_shift")
    )
    with_offsets = lookup_join(sliced, offsets, ["_slice", *group_cols])
    return with_offsets.select(
        *df.columns, "_slice", expr("_row + _shift").alias(rank_col)
    )


def with_previous_row(
    df: DataFrame, group_sizes: DataFrame, order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the group's preceding row, or null if none.

    ``group_sizes`` holds the group columns and a ``count`` that is an upper bound on each group's
    size. Groups too large for one task are ranked in slices and self-joined on adjacent ranks.
    """
    group_cols = group_sizes.drop("count").columns
    lag_struct = struct(*columns)
    small_groups, large_groups = split_by_group_size(df, group_sizes, salt_by=columns)
    window = Window.partitionBy(*group_cols).orderBy(*order)
    lagged = small_groups.withColumn("previous", lag(lag_struct).over(window))
    if large_groups is None:
        return lagged
    ranked = with_rank(large_groups, group_cols, order, "_number")
    previous_rows = ranked.select(
        *group_cols, expr("_number + 1 AS _number"), lag_struct.alias("previous")
    )
    joined = shuffle_join(ranked, previous_rows, [*group_cols, "_number"], "left")
    return lagged.unionByName(joined.drop("_number"))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    weights: Mapping[str, Column | str],
) -> DataFrame:
    """Add each weight's inclusive running sum ``<name>_so_far`` and group total ``<name>_in_all``."""
    sliced = stage(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_totals = sliced.groupBy("_slice", *group_cols).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = slice_totals.select(
        "_slice",
        *group_cols,
        *(F.sum(name).over(group_window).alias(f"{name}_in_all") for name in weights),
        *(
            (F.sum(name).over(group_window.orderBy("_slice")) - col(name)).alias(
                f"{name}_so_far"
            )
            for name in weights
        ),
    )
    running_window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    return (
        lookup_join(sliced, offsets, ["_slice", *group_cols])
        .withColumns(running_totals)
        .drop("_slice")
    )
