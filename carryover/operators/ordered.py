"""Row numbering and running aggregates that never send a whole table or a hot key to a single task.

Rows are partitioned into slices of roughly equal size. Each slice is processed independently, and its offset
from the preceding slices comes from a summary with one row per slice (one per task), small enough to broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.operators.lineage import materialize

SLICE = "_slice"

# Id assignment sizes its slices from these constants, so ids do not depend on the cluster or input file layout.
_ROWS_PER_SLICE = 2_000_000
_MIN_SLICES = 256


def assign_sequential_ids(
    df: DataFrame, key: str, id_col: str, first: int = 1, keys: DataFrame | None = None
) -> DataFrame:
    """Set ``id_col`` to consecutive integers from ``first``. Deterministic for a given set of unique keys.

    The keys are counted eagerly. If ``df`` is expensive, pass a cheaper DataFrame with the same keys as ``keys``.
    """
    keys = df if keys is None else keys
    num_slices = _MIN_SLICES + keys.count() // _ROWS_PER_SLICE
    slice_id = F.expr(f"CAST(pmod(xxhash64({key}), {num_slices}) AS INT)")
    slice_sizes = dict(keys.groupBy(slice_id).count().collect())
    offsets = list(
        accumulate(
            (slice_sizes.get(i, 0) for i in range(num_slices)), initial=first - 1
        )
    )
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), slice_id)
    return df.withColumn(
        id_col, offset + F.row_number().over(Window.partitionBy(slice_id).orderBy(key))
    )


class RunningWindow:
    """Alternative to ``Window.partitionBy(keys).orderBy(order)`` for keys that may be too large for one task.

    Keys must not be null, and ``order`` must be unique within each key. Call ``slice`` first; its result can
    be reused for several aggregates.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]) -> None:
        self.keys = list(keys)
        self.order = list(order)

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice id. Materialized because range boundaries are sampled and must stay fixed."""
        range_partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(range_partitioned.withColumn(SLICE, F.spark_partition_id()))

    def earlier_sum(
        self, sliced_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the running sum of ``value`` over the key's preceding rows; 0 for its first row."""
        return self._earlier(
            sliced_df,
            value,
            output_col,
            F.sum,
            lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        )

    def earlier_max(
        self, sliced_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the running maximum of ``value`` over the key's preceding rows; null for its first row."""
        return self._earlier(sliced_df, value, output_col, F.max, F.greatest)

    def _earlier(
        self,
        sliced_df: DataFrame,
        value: Column,
        output_col: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        preceding_rows = (Window.unboundedPreceding, -1)
        across_slices = (
            Window.partitionBy(*self.keys).orderBy(SLICE).rowsBetween(*preceding_rows)
        )
        within_slice = (
            Window.partitionBy(*self.keys, SLICE)
            .orderBy(*self.order)
            .rowsBetween(*preceding_rows)
        )
        slice_totals = sliced_df.groupBy(*self.keys, SLICE).agg(
            aggregate(value).alias("_total")
        )
        prefix_totals = slice_totals.select(
            *self.keys,
            SLICE,
            aggregate(F.col("_total")).over(across_slices).alias("_carry"),
        )
        # Only a key that continues from the previous slice has a carry value, so at most one row per slice is broadcast.
        carry_values = F.broadcast(prefix_totals.where("_carry IS NOT NULL"))
        return (
            sliced_df.withColumn(output_col, aggregate(value).over(within_slice))
            .join(carry_values, [*self.keys, SLICE], "left")
            .withColumn(output_col, combine(F.col(output_col), F.col("_carry")))
            .drop("_carry")
        )
