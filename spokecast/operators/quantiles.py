"""Exact, linearly interpolated quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    floor,
    sort_array,
    when,
    xxhash64,
)

from spokecast.operators.joins import get_max_group_size, split_by_group_size
from spokecast.operators.ranking import with_running_totals
from spokecast.operators.staging import get_staged_size, stage

QuantileSpecs = Mapping[str, tuple[str, float]]


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], specs: QuantileSpecs
) -> DataFrame:
    """Return one row per group with values, and a column per ``name: (column, fraction)`` spec.

    Nulls are ignored, and without group columns there is exactly one row. The input is read once
    and reduced to a count per distinct value. Spark's ``percentile`` holds a group's distinct
    values in one task's memory, so it is used only for groups measured to be small enough.
    Larger groups use cumulative counts, which can be distributed across any number of tasks.
    """
    values = _unpivot_values(df, group_cols, specs)
    counts = stage(values.groupBy(*values.columns).agg(expr("count(1) AS _count")))
    return _quantiles_from_counts(
        counts, get_staged_size(counts).rows, group_cols, specs
    )


def weighted_quantiles(
    weighted_df: DataFrame, group_cols: Sequence[str], specs: QuantileSpecs
) -> DataFrame:
    """Compute ``exact_quantiles`` of pre-aggregated values, weighting each row by its ``count``."""
    weighted_df = stage(weighted_df)
    counts = _unpivot_values(weighted_df, [*group_cols, "count AS _count"], specs)
    return _quantiles_from_counts(
        counts,
        get_staged_size(weighted_df).rows * len(_get_value_columns(specs)),
        group_cols,
        specs,
    )


def exact_quantile(df: DataFrame, column: str, fraction: float) -> Column:
    """Return one quantile over all rows as a scalar subquery."""
    return exact_quantiles(df, [], {"quantile": (column, fraction)}).scalar()


def exact_medians_with_group_sizes(
    df: DataFrame, group_sizes: DataFrame, column: str, name: str
) -> DataFrame:
    """Compute exact medians, given ``group_sizes`` with the group columns and each row ``count``.

    Counting distinct values has no benefit in small groups, so it is only done for large ones.
    """
    group_cols = group_sizes.drop("count").columns
    small_groups, large_groups = split_by_group_size(df, group_sizes, salt_by=[column])
    # Group by a hash first: tasks with many groups sort by the keys, which is slow on strings.
    middle_sum = "get(_values, int((size(_values) - 1) / 2)) + get(_values, int(size(_values) / 2))"
    medians = (
        small_groups.withColumn("_hash", xxhash64(*group_cols))
        .repartition("_hash")
        .groupBy("_hash", *group_cols)
        .agg(sort_array(collect_list(column)).alias("_values"))
        .selectExpr(*group_cols, f"({middle_sum}) / 2 AS {name}")
    )
    if large_groups is None:
        return medians
    return medians.union(
        exact_quantiles(large_groups, group_cols, {name: (column, 0.5)})
    )


def _get_value_columns(specs: QuantileSpecs) -> list[str]:
    return list(dict.fromkeys(column for column, _ in specs.values()))


def _unpivot_values(
    df: DataFrame, id_exprs: Sequence[str], specs: QuantileSpecs
) -> DataFrame:
    value_exprs = ", ".join(f"double({column})" for column in _get_value_columns(specs))
    exploded = df.selectExpr(
        *id_exprs, f"posexplode(array({value_exprs})) AS (_column, _value)"
    )
    return exploded.filter("_value IS NOT NULL")


def _quantiles_from_counts(
    counts: DataFrame, max_rows: int, group_cols: Sequence[str], specs: QuantileSpecs
) -> DataFrame:
    columns = _get_value_columns(specs)
    max_group_size = get_max_group_size(counts.sparkSession)
    targets = {
        name: (columns.index(column), fraction)
        for name, (column, fraction) in specs.items()
    }
    if max_rows <= max_group_size:
        return _quantiles_in_memory(counts, group_cols, targets)
    if not group_cols:
        return _quantiles_by_running_count(counts, group_cols, targets)
    small_groups, large_groups = split_by_group_size(
        counts, counts.groupBy(*group_cols).count(), salt_by=["_value"]
    )
    quantiles = _quantiles_in_memory(
        small_groups.repartition(*group_cols), group_cols, targets
    )
    return (
        quantiles
        if large_groups is None
        else quantiles.union(
            _quantiles_by_running_count(large_groups, group_cols, targets)
        )
    )


def _quantiles_in_memory(
    counts: DataFrame, group_cols: Sequence[str], targets: Mapping
) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        *(
            expr(
                f"percentile(IF(_column = {column_index}, _value, NULL), {fraction}D, _count) AS {name}"
            )
            for name, (column_index, fraction) in targets.items()
        )
    )


def _quantiles_by_running_count(
    counts: DataFrame, group_cols: Sequence[str], targets: Mapping
) -> DataFrame:
    def interpolate_quantile(column_index: int, fraction: float) -> Column:
        position = expr(
            f"IF(_column = {column_index}, (values_in_all - 1) * {fraction}D, NULL)"
        )
        preceding_count = expr("values_so_far - _count")
        lower = F.max(when(preceding_count <= floor(position), col("_value")))
        upper = F.max(when(preceding_count <= ceil(position), col("_value")))
        rank = F.max(position)
        interpolated = (ceil(rank) - rank) * lower + (rank - floor(rank)) * upper
        return when(lower == upper, lower).otherwise(interpolated)

    running_counts = with_running_totals(
        counts, [*group_cols, "_column"], ["_value"], {"values": "_count"}
    )
    return running_counts.groupBy(*group_cols).agg(
        *(interpolate_quantile(*target).alias(name) for name, target in targets.items())
    )
