from collections import defaultdict
from dataclasses import replace

import pytest

from carryover.jobs.steps import run_step
from carryover.jobs.validate import assign_interface_ids, validate
from carryover.operators.ranges import IdRange
from carryover.queries import validation
from carryover.queries.common import CUTOVER_SETTINGS, read_target, trial
from tests.support import to_multiset, read_table, collect_rows
from tests.world import NOW, ORGANIZATION, UNIT, USER, SourceDataBuilder

TODAY = NOW.replace(hour=0)
VENDOR = {"vendor_num": "100", "vendor_name": "Another Name"}

# Case name -> (staged header values, expected values after validation).
HEADER_CASES = {
    "no input is no error": (
        {},
        {"error_message": None, "org_id_r12": UNIT, "created_by": USER},
    ),
    "vendor by number alone": (
        VENDOR | {"vendor_site_code": "main"},
        {"vendor_id_r12": 511, "vendor_site_id_r12": 512},
    ),
    "skipped lookup keeps its id": (
        {"vendor_num": "100", "vendor_id_r12": 7},
        {"vendor_id_r12": 7},
    ),
    "skipped terms lose their id": (
        {"payment_terms_id_r12": 7},
        {"payment_terms_id_r12": None},
    ),
    "leading zero": (
        {"ship_to_location_code": "123"},
        {"ship_to_location_id_r12": 513},
    ),
    "head office": (
        {"ship_to_location_code": "CORPORATE"},
        {"ship_to_location_id_r12": 601},
    ),
    "head office in mixed case": (
        {"ship_to_location_code": "Corporate"},
        {"error_message": " |ship to location code Corporate is not set up"},
    ),
    "trimmed terms": ({"payment_terms": " NET30 "}, {"payment_terms_id_r12": 515}),
    "mapped terms": ({"payment_terms": " N60"}, {"payment_terms_id_r12": 602}),
    "map needs the untrimmed terms": (
        {"payment_terms": "N60"},
        {"error_message": " |Payment termsN60 not valid "},
    ),
    "organization": (
        {"ship_to_organization_id": 3},
        {"ship_to_organization_id_r12": ORGANIZATION},
    ),
    "errors add up in order": (
        {
            "vendor_num": "9",
            "vendor_name": "V",
            "employee_number": "2",
            "employee_name": "Twin, Kim",
        },
        {
            "process_status": "validation error",
            "error_message": " |Vendor with name V and number 9 is not set up"
            " |Employee with number 2 and name Twin, Kim is not converted to r12",
        },
    ),
    "long errors are cut": (
        {"vendor_num": "9", "vendor_name": "é" * 2000},
        {"error_message": " |Vendor with name ".ljust(1000, "é")},
    ),
    "old errors go": (
        {"process_status": "IMPORT ERROR", "error_message": "x"},
        {"error_message": None},
    ),
    "load errors stay": (
        {"process_status": "load_error"},
        {"process_status": "load_error", "org_id_r12": None},
    ),
    "padded status is not pending": (
        {"process_status": "new "},
        {"process_status": "new "},
    ),
    "outside the id range": (
        {"conversion_id": 5000},
        {"process_status": "new", "header_interface_id": None},
    ),
    "attributes by default": (
        {},
        {"attribute1_r12": "RMS", "attribute3_r12": "0", "attribute9_r12": None},
    ),
    "attributes translated": (
        {
            "attribute1_11i": "custom decorating",
            "attribute3_11i": "12",
            "attribute9_11i": "77 - CMD-X",
        },
        {"attribute1_r12": "PIC", "attribute3_r12": "012", "attribute9_r12": "77 -PIC"},
    ),
}


@pytest.fixture(scope="module")
def validated(spark, tmp_path_factory):
    builder = SourceDataBuilder()
    builder.new("location", 601, code="CORPORATE")
    builder.new("terms", 602, name="NET60", flag="y")
    builder.new("value_map", 603, name="PAY_TERM", code=" N60", code2="NET60")
    for person_id in (604, 605):
        builder.new(
            "person",
            person_id,
            name="Twin, Kim",
            person_type=6,
            start_date=NOW,
            end_date=NOW,
        )
    for number, (header, _) in enumerate(HEADER_CASES.values(), 1):
        builder.staged_header(number, **header)
    builder.staged_header(100)
    builder.staged_line(101, 100, uom="XX")
    builder.staged_line(102, 100, uom="EA")
    builder.staged_line(103, 100, process_status="validated", process_stage="Earlier")
    builder.staged_header(200, payment_terms="?")
    builder.staged_line(201, 200, reason_name="Why")
    builder.staged_header(300)
    builder.staged_header(301, 300)
    builder.staged_line(302, 300, uom="XX")
    builder.staged_line(400)
    for number in (500, 600):
        builder.po_line(number)
        builder.staged_header(number)
        po_fields = {
            "po_number": f"R{number}",
            "po_line_num": 1,
            "shipment_num": 1,
            "po_distribution_num": 1,
        }
        builder.staged_line(
            number,
            **po_fields,
            attribute3_11i_txn="three",
            attribute4_11i_txn="four",
            attribute5_11i_txn="R",
        )
    ids = dict.fromkeys(
        ["po_header_id", "po_line_id", "po_line_location_id", "po_distribution_id"],
        9600,
    )
    builder.add(
        "target_receipts", transaction_id=1, interface_source_line_id=600, **ids
    )
    workspace = trial(spark, builder.write(tmp_path_factory.mktemp("cases")))
    run_step(workspace, replace(CUTOVER_SETTINGS, ids=IdRange(high=1000)), validate)
    return [
        {row["row_id"]: row for row in collect_rows(workspace.read(table))}
        for table in ("staged_headers", "staged_lines")
    ]


@pytest.mark.parametrize(
    ("number", "case"), list(enumerate(HEADER_CASES, 1)), ids=list(HEADER_CASES)
)
def test_header_validation(validated, number, case):
    expected = HEADER_CASES[case][1]
    assert {column: validated[0][number][column] for column in expected} == expected


def test_invalid_line_fails_entire_shipment(validated):
    headers, lines = validated
    sibling_error = " |One or More line(s) failed validation for this Header"
    assert headers[100]["error_message"] == " |Corresponding line(s) failed validation"
    assert lines[101]["error_message"] == " |UOM codeXX is not converted to r12"
    assert (lines[102]["error_message"], lines[102]["uom_r12"]) == (sibling_error, "EA")
    assert (lines[103]["error_message"], lines[103]["process_stage"]) == (
        sibling_error,
        "Earlier",
    )
    assert {
        row["process_status"] for row in (headers[100], lines[102], lines[103])
    } == {"validation error"}


def test_line_requires_exactly_one_valid_header(validated):
    _, lines = validated
    assert (
        lines[201]["error_message"]
        == " Header Failed Validation | |reason with name Why is not converted to r12"
    )
    assert {
        lines[302]["error_message"],
        lines[400]["error_message"],
    } == {"Unexpected Error while setting header_interface_id"}


def test_valid_line_gets_ids_and_attributes_unless_already_loaded(validated):
    headers, lines = validated
    assert (lines[500]["process_status"], lines[500]["po_distribution_id_r12"]) == (
        "validated",
        9500,
    )
    assert lines[500]["header_interface_id"] == headers[500]["header_interface_id"]
    assert [lines[500][f"attribute{index}_r12_txn"] for index in (3, 4, 11, 14)] == [
        None,
        "three",
        None,
        "four",
    ]
    assert lines[600]["error_message"] == " |Receipt already created for this record"


def test_purchasing_period_is_closed_and_inventory_period_open_on_end_date(
    spark, tmp_path
):
    builder = SourceDataBuilder()
    builder.change("ledger_period", end_date=TODAY)
    builder.change("inventory_period", end_date=TODAY)
    builder.staged_header(1)
    (header,) = collect_rows(
        validation.validate_headers(spark, builder.write(tmp_path))
    )
    assert (
        header["error_message"] == " |Purchasing Period Not Open for the date 28-JUN-24"
    )


def test_invalid_target_setup_reports_errors_and_warnings(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.new("operating_unit", 1, name="Domestic Goods")
    builder.new("organization", 2, code="dmi")
    context = read_target(spark, builder.write(tmp_path), CUTOVER_SETTINGS).context
    assert (
        context.org_id,
        context.organization_id,
        context.purchasing_open,
        context.inventory_open,
    ) == (None, None, False, True)
    assert (len(context.errors), len(context.warnings)) == (1, 1)


def test_fallback_user_applies_only_when_configured_user_is_missing(spark, tmp_path):
    folder = SourceDataBuilder().write(tmp_path)
    settings = replace(CUTOVER_SETTINGS, fallback_user_id=9)
    assert read_target(spark, folder, settings).context.user_id == USER
    assert (
        read_target(
            spark, folder, replace(settings, user_name="NOBODY")
        ).context.user_id
        == 9
    )


def test_interface_ids_are_new_consecutive_and_propagated_to_lines(spark, rough):
    result = collect_rows(validation.assign_interface_ids(spark, rough))
    headers, lines, interface_rows = (
        read_table(rough, table)
        for table in ("staged_headers", "staged_lines", "interface_rows")
    )
    new_ids = {
        (row["record_type"], row["row_id"]): row["interface_id"] for row in result
    }
    for record_type, rows, column in (
        ("header", headers, "header_interface_id"),
        ("line", lines, "interface_transaction_id"),
    ):
        used_ids = [row.get(column) for row in headers + lines + interface_rows]
        max_id = max(
            filter(
                None,
                used_ids
                + [
                    row["interface_id"]
                    for row in interface_rows
                    if row["record_type"] == record_type
                ],
            )
        )
        pending = [
            row
            for row in rows
            if (row["process_status"] or "").lower()
            in ("new", "validation error", "import error")
        ]
        assert sorted(new_ids[record_type, row["row_id"]] for row in pending) == list(
            range(max_id + 1, max_id + 1 + len(pending))
        )
        assert to_multiset(result, "record_type")[(record_type,)] == len(pending)
    header_ids_by_shipment = defaultdict(list)
    stored_header_ids = {line["row_id"]: line["header_interface_id"] for line in lines}
    for header in headers:
        header_ids_by_shipment[header["shipment_header_id"]].append(
            new_ids.get(("header", header["row_id"]), header["header_interface_id"])
        )
    for row in result:
        header_ids = header_ids_by_shipment[row["shipment_header_id"]]
        inherited_id = (
            header_ids[0]
            if len(header_ids) == 1
            else stored_header_ids.get(row["row_id"])
        )
        assert row["header_count"] == len(header_ids)
        assert row["header_interface_id"] == (
            row["interface_id"] if row["record_type"] == "header" else inherited_id
        )


def test_interface_ids_are_not_reused_after_staging_reset(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.staged_header(1)
    workspace = trial(spark, builder.write(tmp_path))
    assigned_ids = []
    for _ in range(2):
        with workspace.transaction():
            workspace.keep("staged_headers", workspace.sources.paths("staged_headers"))
            assigned_ids += to_multiset(
                assign_interface_ids(workspace, CUTOVER_SETTINGS).headers,
                "header_interface_id",
            )
    assert assigned_ids == [(1,), (2,)]
