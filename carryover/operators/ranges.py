"""Inclusive id ranges and equal-width range splitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_half_up(dividend: int, divisor: int) -> int:
    """Divide two non-negative integers, rounding half up. Exact for ids of any size."""
    return (2 * dividend + divisor) // (2 * divisor)


@dataclass(frozen=True)
class IdRange:
    """An inclusive id range from ``low`` to ``high``; a bound of None leaves that side unbounded."""

    low: int | None = None
    high: int | None = None

    def __str__(self) -> str:
        bounds = [
            f"{prefix}{bound}"
            for prefix, bound in (("from", self.low), ("to", self.high))
            if bound is not None
        ]
        return "-".join(bounds) or "all"

    def holds(self, column: str) -> Column:
        """Return a range predicate on ``column`` that can be pushed down to the file scan."""
        condition = F.lit(True)
        if self.low is not None:
            condition &= F.col(column) >= self.low
        if self.high is not None:
            condition &= F.col(column) <= self.high
        return condition


@dataclass(frozen=True)
class EvenSplit:
    """``parts`` contiguous, equal-width ranges covering ``low`` to ``high``; the last may extend past ``high``."""

    low: int
    high: int
    parts: int

    @property
    def width(self) -> int:
        """The number of ids in each part."""
        return divide_half_up(self.high - self.low, self.parts) + 1

    @property
    def covered(self) -> IdRange:
        """The id range covered by all parts."""
        return IdRange(self.low, self.part(self.parts).high)

    def part(self, part_number: int) -> IdRange:
        """Return the id range for a 1-based part number."""
        start = self.low + (part_number - 1) * self.width
        return IdRange(start, start + self.width - 1)

    def part_of(self, column: str) -> Column:
        """Return the part number for each id, or null if out of range. Uses arithmetic to avoid a range join."""
        return F.when(
            self.covered.holds(column),
            F.expr(f"({column} - ({self.low})) div {self.width} + 1"),
        )
