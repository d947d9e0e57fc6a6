"""Split the conversion ids into the number of ranges configured in the target."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.operators.ranges import EvenSplit


class InvalidSettingError(ValueError):
    """Raised when the value map does not contain exactly one valid value for a setting."""


def get_configured_range_count(target_masters: DataFrame) -> int:
    """Read the number of ranges from the value map entry THREADS / RECEIPTS."""
    entries = target_masters.where(
        "kind = 'value_map' AND name = 'THREADS' AND code = 'RECEIPTS'"
    )
    ((count, value),) = entries.selectExpr("count(*)", "max(code2)").collect()
    if count != 1:
        raise InvalidSettingError(
            f"The value map has {count} entries for THREADS / RECEIPTS, not one"
        )
    if not re.fullmatch("0*[1-9][0-9]*", value or ""):
        raise InvalidSettingError(
            f"The value map entry THREADS / RECEIPTS is {value!r}, not a positive integer"
        )
    return int(value)


def split_conversion_ids(df: DataFrame, range_count: int) -> EvenSplit | None:
    """Split the conversion ids into equal-width ranges, or return None if ``df`` is empty."""
    ((min_id, max_id),) = df.selectExpr(
        "min(conversion_id)", "max(conversion_id)"
    ).collect()
    return None if min_id is None else EvenSplit(min_id, max_id, range_count)


def count_rows_per_range(df: DataFrame, split: EvenSplit) -> DataFrame:
    """Return the bounds and row count of each range in ``split``, including empty ranges."""
    bucketed = df.select(
        split.part_of("conversion_id").alias("range_no"), F.lit(1).alias("row_count")
    )
    all_ranges = df.sparkSession.range(1, split.parts + 1).selectExpr(
        "id AS range_no", "0 AS row_count"
    )
    range_counts = (
        bucketed.unionByName(all_ranges)
        .groupBy("range_no")
        .agg(F.sum("row_count").alias("row_count"))
    )
    start = (F.col("range_no") - 1) * split.width + split.low
    return range_counts.select(
        F.col("range_no").cast("int"),
        start.alias("from_id"),
        (start + (split.width - 1)).alias("to_id"),
        "row_count",
    )
