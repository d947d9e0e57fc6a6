"""Legacy source tables and the business rules used to filter and classify their rows."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.operators.lineage import store
from carryover.sources.schemas import QUANTITY
from carryover.sources.tables import Tables

RECEIVE = "RECEIVE"
CORRECT = "CORRECT"
RETURN = "RETURN TO VENDOR"

FORMER_EMPLOYEE = 9

# Quantities are settled to one decimal place, so smaller differences are treated as zero.
QUANTITY_TOLERANCE = Decimal("0.05")

# Maximum number of transactions whose ids fit in each task's memory, for filtering rows before the shuffle.
_MAX_IDS_PER_TASK = 500_000


@dataclass(frozen=True)
class LegacyTables:
    """The source tables for extraction."""

    po_lines: DataFrame
    transactions: DataFrame
    shipment_headers: DataFrame
    shipment_lines: DataFrame
    masters: DataFrame

    TABLES = (
        "converted_po_lines",
        "legacy_transactions",
        "legacy_shipment_headers",
        "legacy_shipment_lines",
        "legacy_masters",
    )

    @classmethod
    def read(cls, tables: Tables) -> LegacyTables:
        """Read the legacy tables from a directory or workspace."""
        return cls(*map(tables.read, cls.TABLES))

    def around(self, transactions: DataFrame) -> LegacyTables:
        """Prune the tables to the rows needed to extract ``transactions``, without changing the extraction result.

        The transactions are materialized and their id ranges are pushed down to the other table scans. Ids increase
        over time, so for recent transactions Parquet skips nearly all of the history. Small batches are also filtered
        by id with a semi join; large batches leave that filtering to the extraction joins.
        """
        keys = ("po_line_location_id", "shipment_header_id", "shipment_line_id")
        materialized = store(
            transactions, **{key: F.struct(F.min(key), F.max(key)) for key in keys}
        )

        def prune_by_key(df: DataFrame, key: str) -> DataFrame:
            in_range = df.where(F.col(key).between(*materialized.metrics[key]))
            if materialized.count > _MAX_IDS_PER_TASK:
                return in_range
            return in_range.join(materialized.rows.select(key), key, "left_semi")

        return replace(
            self,
            transactions=materialized.rows,
            po_lines=prune_by_key(self.po_lines, "po_line_location_id"),
            shipment_headers=prune_by_key(self.shipment_headers, "shipment_header_id"),
            shipment_lines=prune_by_key(self.shipment_lines, "shipment_line_id"),
        )


def master(masters: DataFrame, kind: str, key: str, **columns: str) -> DataFrame:
    """Select master records of one kind for a join, aliasing the id as ``key`` and ``columns`` as alias=source."""
    alias_exprs = [f"{source} AS {alias}" for alias, source in columns.items()]
    return masters.where(F.col("kind") == kind).selectExpr(
        f"master_id AS {key}", *alias_exprs
    )


def is_receipt() -> Column:
    """Check whether a transaction is a receipt. The transaction type must match exactly."""
    return F.col("transaction_type") == RECEIVE


def distinct_receipts(transactions: DataFrame, *columns: str | Column) -> DataFrame:
    """Return deduplicated receipts. Rows sharing an id are identical, so only the selected columns are compared."""
    return (
        transactions.where(is_receipt()).select("transaction_id", *columns).distinct()
    )


def distinct_movements(transactions: DataFrame, *columns: str | Column) -> DataFrame:
    """Return deduplicated receipts, corrections and returns, each with its signed change in received quantity."""
    transaction_type = F.col("transaction_type")
    quantity = F.zeroifnull("quantity")
    signed_quantity = (
        F.when(transaction_type == RETURN, -quantity)
        .otherwise(quantity)
        .alias("change")
    )
    movements = transactions.where(transaction_type.isin(RECEIVE, CORRECT, RETURN))
    return movements.select("transaction_id", signed_quantity, *columns).distinct()


def is_former_employee() -> Column:
    """Whether a person version is that of a former employee; an unknown person is not."""
    return F.col("person_type").eqNullSafe(FORMER_EMPLOYEE)


def is_converted() -> Column:
    """Check whether the upstream purchase order conversion loaded a PO line into the target."""
    return F.col("process_status") == "SUCCESS"


def is_not_cancelled() -> Column:
    """Check whether a PO line is explicitly flagged as not cancelled."""
    return F.col("cancel_flag") == "N"


def open_quantity() -> Column:
    """Return the quantity received but not billed on a PO line; negative if overbilled."""
    return F.zeroifnull("quantity_received") - F.zeroifnull("quantity_billed")


def is_unsettled() -> Column:
    """Check whether a PO line's received and billed quantities differ by at least ``QUANTITY_TOLERANCE``."""
    return F.abs(open_quantity()) >= QUANTITY_TOLERANCE


def has_received() -> Column:
    """Check whether a PO line has a non-zero received quantity."""
    return F.col("quantity_received") != 0


def receipt_quantity() -> Column:
    """Return the quantity to migrate for a PO line: the open quantity if positive, otherwise the total received."""
    unbilled = open_quantity()
    return (
        F.when(unbilled > 0, unbilled)
        .otherwise(F.col("quantity_received"))
        .cast(QUANTITY)
    )


def get_unsettled_po_lines(po_lines: DataFrame) -> DataFrame:
    """Return converted, non-cancelled PO lines whose received and billed quantities differ."""
    return po_lines.where(is_converted() & is_not_cancelled() & is_unsettled())


def get_open_po_lines(po_lines: DataFrame) -> DataFrame:
    """Return the PO lines eligible for receipt extraction: unsettled lines with a non-zero received quantity."""
    return get_unsettled_po_lines(po_lines).where(has_received())
