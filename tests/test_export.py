from datetime import datetime

from carryover.sources.export import land_export, write_export
from carryover.sources.schemas import SCHEMAS
from carryover.sources.workspace import Workspace, partition_of
from tests.support import to_multiset
from tests.world import SourceDataBuilder

# Synthetic strings that often fail to round-trip through delimited files.
EDGE_CASE_STRINGS = [
    " blanks ",
    'say "hi"',
    '"',
    "a,b",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
    "\n",
    "\t",
    "é\U0001f600",
    "\0a\0",
    "#",
    "null",
]


def test_land_export_is_lossless_and_idempotent(spark, tmp_path):
    builder = SourceDataBuilder()
    for transaction_id, text in enumerate(EDGE_CASE_STRINGS, 1):
        timestamp = datetime(2024, 2 + transaction_id % 2, 10, 2, 30, 0, 123_456)
        builder.transaction(
            transaction_id,
            attribute1=text,
            attribute14=text,
            attribute5="",
            transaction_date=timestamp,
            quantity=-0.0001,
        )
    builder.tables["legacy_transactions"] *= 2
    workspace = Workspace.scratch(spark, builder.write(tmp_path / "sources"))
    write_export(
        workspace.read_as_stored("legacy_transactions"), str(tmp_path / "export")
    )
    for _ in range(2):
        assert land_export(workspace, str(tmp_path / "export")).count() == 2 * len(
            EDGE_CASE_STRINGS
        )
    assert to_multiset(workspace.read("legacy_transactions")) == to_multiset(
        workspace.sources.read("legacy_transactions").distinct()
    )
    assert list(map(partition_of, workspace.paths("landed_transactions"))) == [
        "2024-02",
        "2024-03",
    ]


def test_invalid_records_are_quarantined_with_raw_values(spark, tmp_path):
    columns = SCHEMAS["legacy_transactions"].names
    valid_row = dict.fromkeys(
        ["transaction_id", "shipment_header_id", "shipment_line_id", "quantity"], "1"
    )
    valid_row |= dict.fromkeys(
        ["transaction_date", "creation_date"], "2024-01-01 00:00:00"
    )
    # The invalid values are synthetic.
    overrides = [
        {},
        {"quantity": "n/a"},
        {"quantity": '"1,5"'},
        {"attribute3": "é" * 76},
        {"vendor_id": "x"},
    ]
    records = [
        ",".join((valid_row | override).get(column, "") for column in columns)
        for override in overrides
    ]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "part.csv").write_text(
        "\n".join([",".join(columns), *records, "2,cut short"]) + "\n", "utf-8"
    )
    workspace = Workspace.scratch(spark, str(tmp_path))
    for _ in range(2):
        land_export(workspace, str(tmp_path / "export"))
    assert workspace.read("landed_transactions").count() == 1
    assert to_multiset(
        workspace.read("quarantined_records"), "reason", "quantity"
    ) == dict.fromkeys(
        [
            ("bad_quantity", "n/a"),
            ("bad_quantity", "1,5"),
            ("too_wide", "1"),
            ("malformed", "1"),
            ("malformed", None),
        ],
        1,
    )
