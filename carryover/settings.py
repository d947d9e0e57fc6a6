"""User-supplied run configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column

from carryover.functions.dates import timestamp_ntz_lit
from carryover.operators.ranges import IdRange


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run.

    All date checks use ``run_time`` instead of the system clock, so restarts are deterministic.
    A run is identified by its id range and ``run_name``, which defaults to the run time.
    Created rows are attributed to ``user_name``, or to ``fallback_user_id`` if the target has no such user.
    """

    run_time: datetime
    ids: IdRange = IdRange()
    run_name: str | None = None
    user_name: str = "CONVERSION"
    fallback_user_id: int | None = None
    operating_unit: str = "Domestic Goods"
    organization_code: str = "DMI"
    category_set: str = "Inventory"
    import_group_size: int = 10_000

    @property
    def name(self) -> str:
        """The run name, independent of the id range."""
        return self.run_name or self.run_time.strftime("%Y%m%d-%H%M%S")

    @property
    def run_id(self) -> str:
        """The identifier used to track the run's completed steps."""
        return f"{self.name}-{self.ids}"

    @property
    def now(self) -> Column:
        """The run time as a literal column."""
        return timestamp_ntz_lit(self.run_time)

    @property
    def in_range(self) -> Column:
        """A predicate matching rows whose conversion id is in this run's id range."""
        return self.ids.holds("conversion_id")
