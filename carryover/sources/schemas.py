"""Schemas for every table that is read or written.

The ``_11i`` suffix marks a legacy system value; ``_r12`` marks a value converted for the target system.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PO_LINE_KEY = ("po_header_id", "po_line_id", "po_line_location_id")

QUANTITY = DecimalType(18, 4)
QUANTITY_TOTAL_TYPE = DecimalType(28, 4)

# Maximum column lengths in the staging and interface tables: UTF-8 bytes for attributes, characters otherwise.
ATTRIBUTE_BYTES = 150
MESSAGE_WIDTH = 1000
TEXT_WIDTHS = {
    "uom": 3,
    "uom_r12": 3,
    "vendor_site_code": 15,
    "po_number": 20,
    "vendor_num": 30,
    "employee_number": 30,
    "reason_name": 30,
    "category": 40,
    "payment_terms": 50,
    "ship_to_location_code": 60,
    "location_code": 60,
    "deliverto": 60,
    "vendor_name": 240,
    "employee_name": 240,
    "error_message": MESSAGE_WIDTH,
}


def shipment_attributes(suffix: str = "") -> list[str]:
    """Return the names of the 11 free-text attribute columns of a shipment header or line."""
    return [f"attribute{index}{suffix}" for index in range(1, 12)]


def transaction_attributes(suffix: str = "") -> list[str]:
    """Return the names of the 14 free-text attribute columns of a transaction."""
    return [f"attribute{index}{suffix}" for index in range(1, 15)]


def po_line_attributes(suffix: str, prefix: str = "") -> list[str]:
    """Return the names of the four free-text attribute columns a transaction inherits from its PO line."""
    return [f"{prefix}attribute{index}{suffix}" for index in (1, 2, 5, 6)]


def _make_field_builder(data_type: DataType) -> Callable[..., list[StructField]]:
    return lambda *names: [StructField(name, data_type) for name in names]


def _build_schema(*field_groups: list[StructField]) -> StructType:
    return StructType(list(chain(*field_groups)))


_bigint_fields = _make_field_builder(LongType())
_int_fields = _make_field_builder(IntegerType())
_string_fields = _make_field_builder(StringType())
_texts = _make_field_builder(ArrayType(StringType()))
_timestamp_fields = _make_field_builder(TimestampNTZType())
_quantity_fields = _make_field_builder(QUANTITY)

# Read-only tables owned by external systems.
SOURCE_TABLES = {
    "legacy_transactions": _build_schema(
        _bigint_fields("transaction_id", "parent_transaction_id"),
        _string_fields("transaction_type"),
        _timestamp_fields("transaction_date", "creation_date"),
        _bigint_fields(
            "shipment_header_id", "shipment_line_id", *PO_LINE_KEY, "po_distribution_id"
        ),
        _bigint_fields("vendor_id", "vendor_site_id", "employee_id"),
        _bigint_fields("location_id", "deliver_to_location_id", "reason_id"),
        _string_fields("destination_type_code"),
        _quantity_fields("quantity"),
        _string_fields(*transaction_attributes()),
    ),
    "legacy_shipment_headers": _build_schema(
        _bigint_fields(
            "shipment_header_id",
            "vendor_id",
            "vendor_site_id",
            "payment_terms_id",
            "employee_id",
        ),
        _timestamp_fields("last_update_date"),
        _bigint_fields("last_updated_by"),
        _string_fields(*shipment_attributes()),
    ),
    "legacy_shipment_lines": _build_schema(
        _bigint_fields(
            "shipment_line_id",
            "shipment_header_id",
            "ship_to_location_id",
            "category_id",
            "item_id",
        ),
        _bigint_fields("from_organization_id", "to_organization_id"),
        _string_fields(*shipment_attributes()),
    ),
    "legacy_masters": _build_schema(
        _bigint_fields("master_id"),
        _string_fields("kind", "code", "code2", "name"),
        _bigint_fields("parent_id"),
        _int_fields("person_type"),
        _timestamp_fields("start_date", "end_date"),
    ),
    "converted_po_lines": _build_schema(
        _bigint_fields("conversion_id", *PO_LINE_KEY),
        _string_fields("po_number", "legacy_po_number", "vendor_site_code"),
        _bigint_fields("line_num", "shipment_num"),
        _make_field_builder(ArrayType(LongType()))("distribution_nums"),
        _quantity_fields(
            "quantity", "quantity_received", "quantity_billed", "sum_inv_quantity"
        ),
        _string_fields("uom_code", "cancel_flag", "process_status"),
        _string_fields(*po_line_attributes("_r12", prefix="line_")),
    ),
    "target_masters": _build_schema(
        _bigint_fields("master_id"),
        _string_fields("kind", "code", "code2", "name"),
        _bigint_fields("parent_id", "org_id"),
        _int_fields("person_type"),
        _string_fields("flag"),
        _timestamp_fields("start_date", "end_date"),
    ),
    "target_po_lines": _build_schema(
        _bigint_fields("po_distribution_id", *PO_LINE_KEY),
        _string_fields("po_number", "authorization_status", "enabled_flag"),
        _timestamp_fields("start_date_active", "end_date_active"),
        _bigint_fields("org_id", "line_num"),
        _string_fields("item_description"),
        _bigint_fields("shipment_num"),
        _quantity_fields("quantity", "quantity_received", "quantity_billed"),
        _bigint_fields("distribution_num", "distribution_org_id"),
    ),
    "target_receipts": _build_schema(
        _bigint_fields("transaction_id"),
        _string_fields("transaction_type"),
        _timestamp_fields("transaction_date"),
        _bigint_fields(*PO_LINE_KEY, "po_distribution_id", "interface_source_line_id"),
        _quantity_fields("quantity"),
    ),
    "import_errors": _build_schema(
        _bigint_fields("interface_header_id", "interface_line_id"),
        _string_fields("table_name", "interface_type"),
        _bigint_fields("batch_id"),
        _string_fields("column_name", "error_message"),
        _timestamp_fields("creation_date"),
    ),
    "import_refusals": _build_schema(
        _bigint_fields("shipment_header_id", "shipment_line_id"),
        _string_fields("column_name", "error_message"),
    ),
}

STAGED_HEADERS = _build_schema(
    _bigint_fields(
        "row_id", "shipment_header_id", "conversion_id", "header_interface_id"
    ),
    _timestamp_fields("last_update_date"),
    _string_fields("vendor_num", "vendor_name", "vendor_site_code"),
    _bigint_fields("ship_to_location_id"),
    _string_fields("ship_to_location_code"),
    _bigint_fields("ship_to_organization_id"),
    _string_fields("payment_terms", "employee_number", "employee_name"),
    _bigint_fields(
        "created_by",
        "org_id_r12",
        "ship_to_organization_id_r12",
        "vendor_id_r12",
        "vendor_site_id_r12",
    ),
    _bigint_fields(
        "ship_to_location_id_r12", "payment_terms_id_r12", "employee_id_r12"
    ),
    _string_fields("process_status", "process_stage", "error_message"),
    _string_fields(*shipment_attributes("_11i"), *shipment_attributes("_r12")),
)

STAGED_LINES = _build_schema(
    _bigint_fields(
        "row_id",
        "shipment_header_id",
        "shipment_line_id",
        "transaction_id",
        "conversion_id",
    ),
    _bigint_fields("header_interface_id", "interface_transaction_id", *PO_LINE_KEY),
    _string_fields("po_number"),
    _bigint_fields("po_line_num", "shipment_num", "po_distribution_num"),
    _string_fields(
        "vendor_num",
        "vendor_name",
        "vendor_site_code",
        "employee_number",
        "employee_name",
    ),
    _string_fields("category", "location_code", "deliverto", "reason_name"),
    _bigint_fields("item_id", "from_organization_id", "to_organization_id"),
    _string_fields("destination_type_code"),
    _timestamp_fields("transaction_date"),
    _quantity_fields("receipt_quantity"),
    _string_fields("uom"),
    _bigint_fields(
        "vendor_id_r12", "vendor_site_id_r12", "employee_id_r12", "category_id_r12"
    ),
    _bigint_fields("location_id_r12", "deliver_to_location_id_r12", "reason_id_r12"),
    _bigint_fields(
        "from_organization_id_r12",
        "to_organization_id_r12",
        "org_id_r12",
        "user_id_r12",
    ),
    _bigint_fields(
        "po_header_id_r12",
        "po_line_id_r12",
        "po_line_location_id_r12",
        "po_distribution_id_r12",
    ),
    _string_fields("uom_r12", "process_status", "process_stage", "error_message"),
    _string_fields(*shipment_attributes("_11i")),
    _string_fields(
        *transaction_attributes("_11i_txn"), *transaction_attributes("_r12_txn")
    ),
)

# Tables that track conversion progress. A workspace starts them empty or initializes them from existing data.
PROGRESS_TABLES = {
    "staged_headers": STAGED_HEADERS,
    "staged_lines": STAGED_LINES,
    "interface_rows": _build_schema(
        _bigint_fields("interface_id"),
        _string_fields("record_type"),
        _bigint_fields("header_interface_id", "group_id"),
        _string_fields("processing_status_code"),
        _quantity_fields("quantity"),
        _timestamp_fields("creation_date"),
    ),
}

_WORK_ROWS = _build_schema(
    _bigint_fields(
        "conversion_id",
        "transaction_id",
        "shipment_header_id",
        "shipment_line_id",
        *PO_LINE_KEY,
    ),
    _string_fields("po_number", "vendor_site_code", "uom"),
    _bigint_fields("po_line_num", "shipment_num", "po_distribution_num"),
    _int_fields("distribution_count"),
    _quantity_fields("receipt_quantity"),
    _timestamp_fields("transaction_date", "last_update_date"),
    _string_fields("destination_type_code"),
    _bigint_fields("txn_vendor_id", "txn_vendor_site_id", "txn_employee_id"),
    _bigint_fields(
        "location_id", "deliver_to_location_id", "reason_id", "category_id", "item_id"
    ),
    _bigint_fields(
        "from_organization_id",
        "to_organization_id",
        "ship_to_location_id",
        "ship_to_organization_id",
    ),
    _string_fields(
        "ship_to_location_code", "vendor_num", "vendor_name", "payment_terms"
    ),
    _string_fields("employee_number", "employee_name"),
    _texts(
        "header_attributes",
        "line_attributes",
        "transaction_attributes",
        "po_line_attributes",
    ),
)

_HEADER_INTERFACE = _build_schema(
    _bigint_fields("header_interface_id", "group_id"),
    _string_fields("processing_status_code", "receipt_source_code", "transaction_type"),
    _timestamp_fields("creation_date"),
    _bigint_fields("created_by"),
    _string_fields("vendor_num"),
    _bigint_fields("vendor_id"),
    _string_fields("vendor_site_code"),
    _bigint_fields("vendor_site_id", "ship_to_organization_id"),
    _string_fields("location_code"),
    _bigint_fields("location_id", "payment_terms_id", "employee_id", "org_id"),
    _string_fields(*shipment_attributes()),
    _timestamp_fields("last_update_date"),
    _bigint_fields("last_updated_by"),
    _string_fields("operating_unit"),
)

_TRANSACTION_INTERFACE = _build_schema(
    _bigint_fields("interface_transaction_id", "header_interface_id", "group_id"),
    _string_fields(
        "processing_status_code",
        "transaction_status_code",
        "receipt_source_code",
        "transaction_type",
    ),
    _string_fields(
        "auto_transact_code",
        "source_document_code",
        "processing_mode_code",
        "validation_flag",
    ),
    _timestamp_fields("transaction_date", "expected_receipt_date"),
    _bigint_fields("created_by", "interface_source_line_id"),
    _quantity_fields("quantity"),
    _string_fields("uom_code", "destination_type_code"),
    _bigint_fields("category_id", "employee_id", "vendor_id", "vendor_site_id"),
    _bigint_fields(
        "from_organization_id", "to_organization_id", *PO_LINE_KEY, "po_distribution_id"
    ),
    _bigint_fields(
        "location_id",
        "ship_to_location_id",
        "deliver_to_location_id",
        "reason_id",
        "org_id",
    ),
    _string_fields(*transaction_attributes()),
    _timestamp_fields("creation_date", "last_update_date"),
    _bigint_fields("last_updated_by"),
)

# Output tables written by the jobs.
RESULT_TABLES = {
    "work_rows": _WORK_ROWS,
    "quarantined_work_rows": _WORK_ROWS,
    "header_interface": _HEADER_INTERFACE,
    "header_interface_history": _HEADER_INTERFACE,
    "transaction_interface": _TRANSACTION_INTERFACE,
    "transaction_interface_history": _TRANSACTION_INTERFACE,
    "load_log": _build_schema(
        _string_fields("run_id", "record_type"),
        _bigint_fields("row_id"),
        _string_fields("outcome", "reason"),
    ),
    "rejected_headers": STAGED_HEADERS,
    "rejected_lines": STAGED_LINES,
    "import_groups": _build_schema(
        _bigint_fields(
            "group_id",
            "header_count",
            "line_count",
            "first_header_id",
            "last_header_id",
        )
    ),
    "audit": _build_schema(
        _bigint_fields("audit_id"),
        _string_fields(
            "run_id",
            "step",
            "run_mode",
            "entity",
            "record_type",
            "outcome",
            "description",
        ),
        _bigint_fields("record_count", "from_id", "to_id"),
        _string_fields("user_name"),
        _timestamp_fields("run_time"),
    ),
    "master_crosswalk": _build_schema(
        _string_fields("kind"),
        _bigint_fields("legacy_id"),
        _string_fields("outcome"),
        _bigint_fields("target_id", "transactions"),
    ),
    "receipt_trace": _build_schema(
        _bigint_fields("transaction_id"),
        _string_fields("link"),
        _bigint_fields("staged_row_id", "staged_transaction_id"),
        _string_fields("process_status"),
        _bigint_fields("group_id"),
        _string_fields("interface_status"),
        _bigint_fields("target_rows", "target_transaction_id"),
    ),
    "import_answers": _build_schema(
        _string_fields("record_type"),
        _bigint_fields("interface_id", "header_interface_id"),
        _string_fields("verdict", "error_message"),
    ),
    "landed_transactions": SOURCE_TABLES["legacy_transactions"],
    "quarantined_records": _build_schema(
        _string_fields(
            *SOURCE_TABLES["legacy_transactions"].names, "unparsed_record", "reason"
        )
    ),
    "passed_headers": STAGED_HEADERS,
    "failed_headers": STAGED_HEADERS,
    "latest_receipts": _build_schema(_bigint_fields(*PO_LINE_KEY, "transaction_id")),
    "counted_receipts": _build_schema(
        _bigint_fields("transaction_id", "vendor_id"),
        _timestamp_fields("transaction_date", "creation_date"),
        _quantity_fields("quantity"),
    ),
    "counted_errors": _build_schema(
        _string_fields("digest", "table_name", "blamed_column"),
        _timestamp_fields("creation_date"),
    ),
    "daily_receipts": _build_schema(
        _make_field_builder(DateType())("receipt_day"),
        _bigint_fields("vendor_id", "receipts"),
        _make_field_builder(QUANTITY_TOTAL_TYPE)("total_quantity"),
        _bigint_fields("late_receipts", "last_transaction_id"),
    ),
    "import_error_rates": _build_schema(
        _timestamp_fields("period_start"),
        _string_fields("blamed_column"),
        _bigint_fields("error_count", "header_errors", "line_errors"),
    ),
    "import_events": _build_schema(
        _string_fields("record_type"),
        _bigint_fields("interface_id", "group_id"),
        _timestamp_fields("load_time", "error_time"),
        _string_fields("error_message"),
    ),
    "import_feedback": _build_schema(
        _string_fields("record_type"),
        _bigint_fields("interface_id"),
        _timestamp_fields("error_time"),
        _string_fields("error_message"),
        _bigint_fields("group_id", "delay_seconds"),
    ),
    "import_complaints": _build_schema(
        _string_fields("record_type"),
        _bigint_fields("interface_id", "header_interface_id"),
        _string_fields("error_message"),
    ),
    "failed_interface_rows": PROGRESS_TABLES["interface_rows"],
    "import_baseline": _build_schema(
        _string_fields("record_type"),
        _bigint_fields(
            "row_id",
            "shipment_header_id",
            "header_interface_id",
            "interface_transaction_id",
        ),
        _string_fields("process_status", "error_message"),
    ),
}

SCHEMAS = {**SOURCE_TABLES, **PROGRESS_TABLES, **RESULT_TABLES}
