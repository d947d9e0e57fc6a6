"""Access to the target system's master data, and to the ids and open periods that a run depends on."""

from __future__ import annotations

import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import is_effective_at
from carryover.settings import Settings
from carryover.sources.tables import Tables


def is_kind(kind: str) -> Column:
    """Check whether a master row is of the given kind."""
    return F.col("kind") == kind


def is_open_purchasing_period() -> Column:
    """Check whether a master row is a ledger period that is open for purchasing."""
    return F.expr("kind = 'ledger_period' AND code = 'PO' AND flag = 'O'")


def is_receiving_organization(settings: Settings) -> Column:
    """Check whether a master row is the receiving inventory organization."""
    return is_kind("organization") & (
        F.upper("code") == settings.organization_code.upper()
    )


def purchasing_period_covers(posting_date: Column) -> Column:
    """Check whether a date falls within a ledger period (start inclusive, end exclusive)."""
    start_of_day = posting_date.cast("timestamp_ntz")
    return (F.col("start_date") <= start_of_day) & (start_of_day < F.col("end_date"))


def inventory_period_covers(posting_date: Column) -> Column:
    """Check whether a date falls within an inventory period (start and end inclusive)."""
    return posting_date.between(
        F.col("start_date").cast("date"), F.col("end_date").cast("date")
    )


def resolve_context(masters_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row with the ``RunContext`` fields, computed in a single pass over the target's master data."""
    name = F.col("name")
    today = settings.now.cast("date")
    is_current = is_effective_at(settings.now)
    is_user = is_kind("user") & (name == settings.user_name) & is_current
    is_operating_unit = (
        is_kind("operating_unit") & (name == settings.operating_unit) & is_current
    )
    is_organization = is_receiving_organization(settings)
    is_category_set = is_kind("category_set") & (name == settings.category_set)
    is_purchasing_open = is_open_purchasing_period() & purchasing_period_covers(today)
    is_inventory_open = is_kind("inventory_period") & inventory_period_covers(today)

    def get_unique_match(condition: Column, column: str) -> Column:
        return F.when(
            F.count_if(condition) == 1, F.max(F.when(condition, F.col(column)))
        )

    def collect_set_if(condition: Column, column: str) -> Column:
        return F.collect_set(F.when(condition, F.col(column)))

    user_id = F.when(F.count_if(is_user) == 0, settings.fallback_user_id).otherwise(
        get_unique_match(is_user, "master_id")
    )
    books_id = get_unique_match(is_operating_unit, "parent_id")
    return masters_df.agg(
        user_id.alias("user_id"),
        get_unique_match(is_operating_unit, "master_id").alias("org_id"),
        books_id.alias("books_id"),
        get_unique_match(is_organization, "master_id").alias("organization_id"),
        get_unique_match(is_category_set, "parent_id").alias("default_category_id"),
        F.array_contains(collect_set_if(is_purchasing_open, "parent_id"), books_id)
        .eqNullSafe(True)
        .alias("purchasing_open"),
        F.arrays_overlap(
            collect_set_if(is_inventory_open, "parent_id"),
            collect_set_if(is_organization, "master_id"),
        ).alias("inventory_open"),
    )


@dataclass(frozen=True)
class RunContext:
    """Values shared by all rows in a run. An id is None unless exactly one master row matches."""

    user_id: int | None
    org_id: int | None
    books_id: int | None
    organization_id: int | None
    default_category_id: int | None
    purchasing_open: bool
    inventory_open: bool

    @property
    def errors(self) -> list[str]:
        """Setup problems that prevent any row from passing validation."""
        return (
            ["The operating unit is not set up exactly once"]
            if self.org_id is None
            else []
        )

    @property
    def warnings(self) -> list[str]:
        """Non-fatal setup problems that only leave columns null."""
        ids = {
            "inventory organization": self.organization_id,
            "category set": self.default_category_id,
        }
        return [
            f"The {name} is not set up exactly once"
            for name, value in ids.items()
            if value is None
        ]


class Target:
    """A run-scoped view of the target system. Tables and context are loaded lazily."""

    TABLES = ("target_masters", "target_po_lines", "target_receipts")

    def __init__(self, tables: Tables, settings: Settings) -> None:
        self._tables = tables
        self.settings = settings
        self.now = settings.now

    @cached_property
    def masters(self) -> DataFrame:
        """All master data and setup rows."""
        return self._tables.read("target_masters")

    @cached_property
    def po_lines(self) -> DataFrame:
        """The PO distributions of the run's operating unit."""
        return self._tables.read("target_po_lines").where(
            F.col("org_id") == self.id("org_id")
        )

    @cached_property
    def receipts(self) -> DataFrame:
        """The receiving transactions that already exist in the target."""
        return self._tables.read("target_receipts")

    @cached_property
    def context(self) -> RunContext:
        """The run's ids and open periods, resolved once and then used as literals."""
        (row,) = resolve_context(self.masters, self.settings).collect()
        return RunContext(**row.asDict())

    def narrowed(self, po_lines_df: DataFrame, receipts_df: DataFrame) -> Target:
        """Return a copy restricted to the given PO lines and receipts, for staged rows that can match only those."""
        subset = copy.copy(self)
        subset.context, subset.po_lines, subset.receipts = (
            self.context,
            po_lines_df,
            receipts_df,
        )
        return subset

    def master(self, kind: str) -> DataFrame:
        """Return the master rows of the given kind."""
        return self.masters.where(is_kind(kind))

    def id(self, field: str) -> Column:
        """Return a run context id as a literal column. An unresolved id is null and matches nothing."""
        return F.lit(getattr(self.context, field)).cast("bigint")
