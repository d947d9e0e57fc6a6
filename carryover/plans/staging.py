"""Container and shared helpers for the header and line staging tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.text import concat_text
from carryover.operators.frames import tagged_union
from carryover.session import run_concurrently
from carryover.sources.schemas import MESSAGE_WIDTH
from carryover.sources.tables import Tables

HEADER = "header"
LINE = "line"
RECORD_TYPES = (HEADER, LINE)

SHIPMENT = "shipment_header_id"
STAGING_TABLE = {HEADER: "staged_headers", LINE: "staged_lines"}
INTERFACE_ID = {HEADER: "header_interface_id", LINE: "interface_transaction_id"}


@dataclass(frozen=True)
class Staging:
    """Staged headers and lines, linked by shipment id. A shipment may have multiple headers."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, factory: Callable[[str], DataFrame]) -> Staging:
        """Build an instance by calling ``factory`` with each record type."""
        return cls(factory(HEADER), factory(LINE))

    @classmethod
    def read(cls, tables: Tables) -> Staging:
        """Read both staging tables from a folder or workspace."""
        return cls.of(lambda record_type: tables.read(STAGING_TABLE[record_type]))

    @classmethod
    def read_as_stored(cls, tables: Tables) -> Staging:
        """Read both staging tables with empty strings preserved, for steps that write them back."""
        return cls.of(
            lambda record_type: tables.read_as_stored(STAGING_TABLE[record_type])
        )

    def __getitem__(self, record_type: str) -> DataFrame:
        return {HEADER: self.headers, LINE: self.lines}[record_type]

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Staging:
        """Apply the same transformation to headers and lines."""
        return Staging(transform(self.headers), transform(self.lines))

    def where(self, condition: Column) -> Staging:
        """Filter headers and lines by a condition."""
        return self.map(lambda rows: rows.where(condition))

    def records(self, *columns: str) -> DataFrame:
        """Union headers and lines, tagging rows with ``record_type`` and filling missing columns with null."""
        projected = self.map(
            lambda rows: rows.selectExpr(
                *[name for name in columns if name in rows.columns]
            )
        )
        combined_df = tagged_union(
            "record_type", {HEADER: projected.headers, LINE: projected.lines}
        )
        return combined_df.selectExpr("record_type", *columns)

    def by_interface_id(self, *columns: str) -> DataFrame:
        """Return ``records`` with an ``interface_id`` column holding each row's interface table id."""
        keyed = Staging.of(
            lambda record_type: self[record_type].withColumn(
                "interface_id", F.col(INTERFACE_ID[record_type])
            )
        )
        return keyed.records("interface_id", *columns)


def run_for_record_types(
    spark: SparkSession, action: Callable[[str], Any]
) -> list[Any]:
    """Run an action concurrently for headers and lines, and return the results in that order."""
    return run_concurrently(spark, lambda: action(HEADER), lambda: action(LINE))


def without_attributes(rows: DataFrame) -> DataFrame:
    """Drop the free-text attribute columns, which validation does not need."""
    return rows.selectExpr(
        *[name for name in rows.columns if not name.startswith("attribute")]
    )


def append_error_message(message: str) -> Column:
    """Append ``message`` to ``error_message``, truncating the result to the column width."""
    return F.substring(
        concat_text(F.col("error_message"), F.lit(message)), 1, MESSAGE_WIDTH
    )


def update_where(
    rows: DataFrame, condition: Column, **values: Column | str
) -> DataFrame:
    """Update columns on matching rows. The condition and all values are evaluated against the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
