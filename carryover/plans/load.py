"""Load validated staged rows into the interface tables read by the target's import."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.functions.text import empty_to_null
from carryover.operators.constraints import (
    Constraint,
    require_max_bytes,
    require_not_null,
    violation_messages,
)
from carryover.operators.frames import union_all
from carryover.operators.groups import aggregate_per_key
from carryover.plans.staging import HEADER, INTERFACE_ID, LINE
from carryover.settings import Settings
from carryover.sources.schemas import (
    ATTRIBUTE_BYTES,
    SCHEMAS,
    shipment_attributes,
    transaction_attributes,
)

WRITTEN = "written"
PRESENT = "present"
REJECTED = "rejected"


@dataclass(frozen=True)
class InterfaceSpec:
    """Constraints and column mappings for loading staged rows into one interface table.

    Unmapped columns default to the staged column of the same name with an ``_r12`` suffix.
    """

    record_type: str
    table: str
    rejects_table: str
    constraints: tuple[Constraint, ...]
    constants: Mapping[str, str | None]
    run_time_columns: tuple[str, ...]
    copied_columns: tuple[str, ...]
    renamed_columns: Mapping[str, str]

    @property
    def id_column(self) -> str:
        """Name of the unique id column, shared by the interface and staging tables."""
        return INTERFACE_ID[self.record_type]

    def rows_for(self, staged_df: DataFrame, settings: Settings) -> DataFrame:
        """Map staged rows to the interface table's schema."""
        constants = {"operating_unit": settings.operating_unit, **self.constants}

        def resolve_column(name: str) -> Column:
            if name in constants:
                return F.lit(constants[name]).alias(name)
            if name in self.run_time_columns:
                return settings.now.alias(name)
            if name in self.copied_columns:
                return F.col(name)
            return F.expr(f"{self.renamed_columns.get(name, name + '_r12')} AS {name}")

        return staged_df.select(*map(resolve_column, SCHEMAS[self.table].names))


# The constants are the import's codes for a new vendor receipt against a PO with immediate delivery.
HEADER_INTERFACE = InterfaceSpec(
    record_type=HEADER,
    table="header_interface",
    rejects_table="rejected_headers",
    constraints=(
        require_not_null("header_interface_id"),
        *[
            require_max_bytes(name, ATTRIBUTE_BYTES)
            for name in shipment_attributes("_r12")
        ],
    ),
    constants={
        "group_id": None,
        "processing_status_code": "PENDING",
        "receipt_source_code": "VENDOR",
        "transaction_type": "NEW",
    },
    run_time_columns=("creation_date", "last_update_date"),
    copied_columns=(
        "header_interface_id",
        "created_by",
        "vendor_num",
        "vendor_site_code",
    ),
    renamed_columns={
        "last_updated_by": "created_by",
        "location_code": "ship_to_location_code",
        "location_id": "ship_to_location_id_r12",
    },
)

TRANSACTION_INTERFACE = InterfaceSpec(
    record_type=LINE,
    table="transaction_interface",
    rejects_table="rejected_lines",
    constraints=(
        require_not_null("interface_transaction_id"),
        require_not_null("header_interface_id"),
        require_not_null("receipt_quantity"),
        *[
            require_max_bytes(name, ATTRIBUTE_BYTES)
            for name in transaction_attributes("_r12_txn")
        ],
    ),
    constants={
        "group_id": None,
        "processing_status_code": "PENDING",
        "transaction_status_code": "PENDING",
        "receipt_source_code": "VENDOR",
        "transaction_type": "RECEIVE",
        "auto_transact_code": "DELIVER",
        "source_document_code": "PO",
        "processing_mode_code": "BATCH",
        "validation_flag": "Y",
    },
    run_time_columns=(
        "transaction_date",
        "expected_receipt_date",
        "creation_date",
        "last_update_date",
    ),
    copied_columns=(
        "interface_transaction_id",
        "header_interface_id",
        "destination_type_code",
    ),
    renamed_columns={
        "created_by": "user_id_r12",
        "last_updated_by": "user_id_r12",
        "interface_source_line_id": "shipment_line_id",
        "quantity": "receipt_quantity",
        "uom_code": "uom_r12",
        # Use the receiving location as both the ship-to and deliver-to location.
        "ship_to_location_id": "location_id_r12",
        "deliver_to_location_id": "location_id_r12",
        **dict(zip(transaction_attributes(), transaction_attributes("_r12_txn"))),
    },
)

INTERFACES = (HEADER_INTERFACE, TRANSACTION_INTERFACE)


def classify_load_candidates(
    candidates_df: DataFrame, loaded_ids_df: DataFrame, interface: InterfaceSpec
) -> DataFrame:
    """Return the ``outcome`` and any rejection ``reason`` for each candidate ``row_id``.

    Rows whose id is in ``loaded_ids_df`` (column ``interface_id``) were loaded earlier and are marked present
    without revalidation. If several candidates share an id, only the lowest ``row_id`` can be written.
    """
    key = interface.id_column
    checked_df = candidates_df.select(
        "row_id", key, violation_messages(interface.constraints).alias("violations")
    )
    all_ids_df = union_all(
        [
            candidates_df.select(key, "row_id"),
            loaded_ids_df.selectExpr(f"interface_id AS {key}"),
        ]
    )
    duplicate_ids_df = aggregate_per_key(
        all_ids_df.where(F.isnotnull(key)),
        [key],
        F.expr("count(*) AS claims"),
        F.expr("min(row_id) AS first_row_id"),
        F.expr("bool_or(row_id IS NULL) AS loaded"),
    ).where("claims > 1")
    duplicate_error = F.when(
        F.col("first_row_id") < F.col("row_id"),
        f"{key} is already used by an earlier row",
    )
    reason = F.when(
        ~F.col("loaded").eqNullSafe(True),
        empty_to_null(F.concat_ws("; ", "violations", duplicate_error)),
    )
    outcome = (
        F.when(F.col("loaded"), PRESENT)
        .when(reason.isNotNull(), REJECTED)
        .otherwise(WRITTEN)
    )
    return checked_df.join(duplicate_ids_df, key, "left").select(
        "row_id", outcome.alias("outcome"), reason.alias("reason")
    )


def apply_load_results(
    staged_df: DataFrame, is_candidate: Column, rejects_df: DataFrame
) -> DataFrame:
    """Mark each staged ``candidate`` as interfaced, or as a load error if it is in ``rejects_df``."""
    is_rejected = F.isnotnull("reason")
    new_status = F.when(is_rejected, status.LOAD_ERROR).when(
        is_candidate, status.INTERFACED
    )
    joined_df = staged_df.join(rejects_df.select("row_id", "reason"), "row_id", "left")
    return joined_df.withColumn(
        "reason", F.when(is_candidate, F.col("reason"))
    ).withColumns(
        {
            "candidate": is_candidate,
            "process_status": new_status.otherwise(F.col("process_status")),
            "process_stage": F.when(is_candidate, status.INTERFACE_STAGE).otherwise(
                F.col("process_stage")
            ),
            "error_message": F.coalesce("reason", "error_message"),
        }
    )
