"""Split pending interface rows into groups that the target can import in parallel."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.operators.ranges import EvenSplit, divide_half_up


@dataclass(frozen=True)
class PendingHeaderStats:
    """The count and interface id bounds of the headers pending import."""

    count: int
    low: int | None
    high: int | None

    @classmethod
    def measure(cls, staged_headers: DataFrame) -> PendingHeaderStats:
        """Compute the statistics from the staged headers."""
        pending_headers = staged_headers.where(
            F.col("process_status") == status.INTERFACED
        )
        (row,) = pending_headers.selectExpr(
            "count(*)", "min(header_interface_id)", "max(header_interface_id)"
        ).collect()
        return cls(*row)

    def group_number(self, group_size: int) -> Column:
        """Return a pending interface row's group number, for about ``group_size`` headers per group; otherwise null.

        Groups are ranges of header ids. Lines include their header's id, so they get the same group without a join.
        """
        if self.low is None:
            return F.lit(None).cast("bigint")
        num_groups = (
            divide_half_up(self.count, group_size) if self.count > group_size else 1
        )
        part_number = EvenSplit(self.low, self.high, num_groups).part_of(
            "header_interface_id"
        )
        return F.when(status.has_import_status("PENDING"), part_number)


def with_group_ids(
    interface_rows: DataFrame, group_number: Column, last_group_id: int
) -> DataFrame:
    """Assign a new group id to rows with a group number; all other rows keep their existing id."""
    return interface_rows.withColumn(
        "group_id", F.coalesce(group_number + last_group_id, "group_id")
    )


def summarize_groups(interface_rows: DataFrame) -> DataFrame:
    """Return the header count, line count and header id range for each group id."""
    return interface_rows.groupBy("group_id").agg(
        F.expr("count_if(record_type = 'header') AS header_count"),
        F.expr("count_if(record_type = 'line') AS line_count"),
        F.expr("min(header_interface_id) AS first_header_id"),
        F.expr("max(header_interface_id) AS last_header_id"),
    )
