"""Minimal, consistent legacy and target ERP data, so tests can introduce one defect at a time.

All names and numbers are synthetic.
"""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from carryover.queries.common import CUTOVER_SETTINGS
from tests.support import write_tables

NOW = CUTOVER_SETTINGS.run_time
DAY = timedelta(days=1)
UNIT = 501
BOOKS = 502
ORGANIZATION = 503
USER = 504


class SourceDataBuilder:
    def __init__(self):
        self.tables = defaultdict(list)
        self.old("vendor", 1, code="100", name="Acme Mills")
        self.old("vendor_site", 1, code="MAIN", parent_id=1)
        self.old("location", 1, code="123", parent_id=1)
        self.old("person", 1, code="E1", name="Doe, Jo", person_type=6)
        self.old("terms", 1, name="NET30")
        self.new("operating_unit", UNIT, name="Domestic Goods", parent_id=BOOKS)
        self.new("organization", ORGANIZATION, code="DMI", org_id=UNIT)
        self.new("user", USER, name="CONVERSION")
        self.new("category_set", 505, name="Inventory", parent_id=506)
        self.new(
            "ledger_period",
            507,
            code="PO",
            flag="O",
            parent_id=BOOKS,
            **_date_range_around(NOW),
        )
        self.new(
            "inventory_period", 508, parent_id=ORGANIZATION, **_date_range_around(NOW)
        )
        self.new("vendor", 511, code="100", name="Acme Mills", flag="Y")
        self.new("vendor_site", 512, code="MAIN", parent_id=511, org_id=UNIT)
        self.new("location", 513, code="0123")
        self.new(
            "person",
            514,
            code="E1",
            name="DOE, JO",
            person_type=6,
            **_date_range_around(NOW),
        )
        self.new("terms", 515, name="NET30", flag="Y")
        self.new("uom", 516, code="EA")

    def add(self, table, **row):
        quantities = {
            name: Decimal(str(value))
            for name, value in row.items()
            if "quantity" in name and value is not None
        }
        self.tables[table].append({**row, **quantities})

    def old(self, kind, master_id, **columns):
        self.add("legacy_masters", kind=kind, master_id=master_id, **columns)

    def new(self, kind, master_id, **columns):
        self.add("target_masters", kind=kind, master_id=master_id, **columns)

    def change(self, kind, **columns):
        """Update all target master records of the given kind."""
        for row in self.tables["target_masters"]:
            if row["kind"] == kind:
                row.update(columns)

    def po_line(self, number, **columns):
        """Add an open PO line that exists in both the legacy and target systems."""
        business_key = {"po_number": f"R{number}", "line_num": 1, "shipment_num": 1}
        defaults = {
            "conversion_id": number,
            "legacy_po_number": f"PO{number}",
            "vendor_site_code": "MAIN",
        }
        defaults |= {
            "distribution_nums": [1],
            "quantity_received": 10,
            "quantity_billed": 4,
            "uom_code": "EA",
        }
        defaults |= {"cancel_flag": "N", "process_status": "SUCCESS"}
        self.add(
            "converted_po_lines",
            **{**_po_key(number), **business_key, **defaults, **columns},
        )
        target_ids = {
            **_po_key(number + 9000),
            "po_distribution_id": number + 9000,
            "distribution_num": 1,
        }
        state = {
            "authorization_status": "APPROVED",
            "enabled_flag": "Y",
            "org_id": UNIT,
            "distribution_org_id": UNIT,
        }
        self.add("target_po_lines", **target_ids, **business_key, **state)

    def shipment(self, number, **columns):
        defaults = {
            "vendor_id": 1,
            "vendor_site_id": 1,
            "employee_id": 1,
            "payment_terms_id": 1,
            "attribute9": "PO",
        }
        audit_fields = {"last_update_date": NOW - DAY, "last_updated_by": 1}
        self.add(
            "legacy_shipment_headers",
            shipment_header_id=number,
            **{**defaults, **audit_fields, **columns},
        )

    def transaction(self, number, po=None, shipment=None, **columns):
        """Add a receipt transaction with its own shipment line; `po` and `shipment` default to `number`."""
        line_key = {
            "shipment_header_id": shipment or number,
            "shipment_line_id": number,
        }
        defaults = {
            "transaction_type": "RECEIVE",
            "transaction_date": NOW - DAY,
            "creation_date": NOW - DAY,
        }
        defaults |= {
            "vendor_id": 1,
            "vendor_site_id": 1,
            "employee_id": 1,
            "location_id": 1,
            "quantity": 10,
        }
        self.add("legacy_shipment_lines", **line_key, ship_to_location_id=1, item_id=1)
        self.add(
            "legacy_transactions",
            transaction_id=number,
            **line_key,
            **{**_po_key(po or number), **defaults, **columns},
        )

    def receipt(self, number, po_line=None, shipment=None, **transaction):
        """Add a PO line, a shipment and a receipt transaction, all with `number` as their ID."""
        self.po_line(number, **(po_line or {}))
        self.shipment(number, **(shipment or {}))
        self.transaction(number, **transaction)

    def staged_header(self, row_id, shipment=None, **columns):
        defaults = {
            "conversion_id": shipment or row_id,
            "process_status": "new",
            "process_stage": "Extract",
        }
        self.add(
            "staged_headers",
            row_id=row_id,
            shipment_header_id=shipment or row_id,
            **{**defaults, **columns},
        )

    def staged_line(self, row_id, shipment=None, **columns):
        defaults = {
            "conversion_id": shipment or row_id,
            "process_status": "new",
            "process_stage": "Extract",
        }
        defaults |= {
            "transaction_id": row_id,
            "shipment_line_id": row_id,
            "receipt_quantity": 1,
            **_po_key(row_id),
        }
        self.add(
            "staged_lines",
            row_id=row_id,
            shipment_header_id=shipment or row_id,
            **{**defaults, **columns},
        )

    def write(self, folder):
        return write_tables(folder, self.tables)


def _date_range_around(timestamp: datetime):
    return {"start_date": timestamp - 20 * DAY, "end_date": timestamp + 20 * DAY}


def _po_key(number):
    return {"po_header_id": number, "po_line_id": number, "po_line_location_id": number}
