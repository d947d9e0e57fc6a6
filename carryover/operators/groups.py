"""Per-key aggregations that avoid full windows, which would send all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RowSelector = Callable[[DataFrame], DataFrame]


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use on a join side that grows with the input.

    Spark underestimates the size of a narrow projection of a wide Parquet table and would collect millions
    of rows on the driver. A sort-merge join can spill, and adaptive query execution (AQE) still handles skew.
    """
    return df.hint("merge")


def repartition_by_keys(df: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into at least ``min_partitions`` partitions, which AQE will not coalesce.

    AQE coalesces by compressed size, but ids and sparse rows are many times larger in memory.
    """
    return df.repartition(
        max(min_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for use in a join that may be skewed.

    AQE splits a skewed join partition only if both sides come directly from a shuffle, and a plain aggregate
    on the join keys would reuse its existing partitioning. Also grouping by a redundant hash leaves the result
    unchanged, but forces a separate shuffle of the (small) aggregated side.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_spread"))
        .agg(*aggregates)
        .drop("_spread")
    )


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys, for a semi or anti join that may be skewed (see ``aggregate_per_key``)."""
    return aggregate_per_key(df, keys, F.expr("count(*) AS _rows")).drop("_rows")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    key_filter: RowSelector | None = None,
) -> DataFrame:
    """Return the rows with the maximum ``order_col`` per key. Ties are kept; null keys are dropped.

    The join back includes ``order_col``, which spreads a hot key across all partitions. ``key_filter`` can
    filter the per-key maximums before that join, which avoids a second join on the wide rows.
    """
    max_per_key = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return df.join(
        hint_sort_merge(key_filter(max_per_key) if key_filter else max_per_key),
        [*keys, order_col],
        "left_semi",
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits of up to 1000, Spark applies the limit on the map side, so a hot key is already reduced
    before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= limit)


def concat_distinct_per_key(
    df: DataFrame, keys: Sequence[str], text_col: str, separator: str, width: int
) -> DataFrame:
    """Concatenate each key's distinct strings in code-point order, truncated to ``width`` characters.

    Every value after the first adds at least a separator, which bounds how many can appear in the result;
    only those are collected. A key with only null values gets null.
    """
    max_values = width // len(separator) + 2
    distinct_values = df.select(*keys, text_col).distinct()
    top_values = top_n_per_key(
        distinct_values, keys, [F.col(text_col).asc_nulls_last()], max_values, "_place"
    )
    concatenated = F.array_join(F.sort_array(F.collect_list(text_col)), separator)
    return top_values.groupBy(*keys).agg(
        F.when(F.count(text_col) > 0, F.substring(concatenated, 1, width)).alias(
            text_col
        )
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null mode of pre-counted values. Ties resolve to the smallest value."""
    sort_key = F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col))
    return F.min(sort_key)[value_col]


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, including null. Cheaper than a distinct count."""
    return F.expr(
        f"NOT min({column}) <=> max({column}) OR count({column}) NOT IN (0, count(*))"
    )
