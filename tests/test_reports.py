"""Check reports that have no SQL equivalent against brute-force results or their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from carryover.queries import legacy_checks, master_data, planning
from carryover.sources.schemas import PO_LINE_KEY
from carryover.sources.tables import Tables
from tests.brute_force import edit_distance, greedy_fixes
from tests.support import to_multiset, read_table, collect_rows, run_reference_sql
from tests.world import NOW, SourceDataBuilder


@pytest.fixture(scope="module")
def receipts(rough):
    rows = read_table(rough, "legacy_transactions")
    return list(
        {
            row["transaction_id"]: row
            for row in rows
            if row["transaction_type"] == "RECEIVE"
        }.values()
    )


def is_approx_quantile(value, sorted_values, quantile, relative_error=0.001):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    count = len(sorted_values)
    return (
        lower_rank < upper_rank
        and upper_rank >= (quantile - relative_error) * count - 1
        and lower_rank <= (quantile + relative_error) * count + 1
    )


def test_fix_plan_matches_greedy_reference(spark, rough):
    gaps = defaultdict(set)
    for row in run_reference_sql(Tables(spark, rough), "gap_results"):
        gaps[row["shipment_header_id"]].add((row["lookup"], row["legacy_value"]))
    assert sorted(
        to_multiset(master_data.master_fix_plan(spark, rough))
    ) == greedy_fixes(gaps.values(), 20)


def test_fix_plan_continues_when_step_unblocks_no_shipments(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.staged_line(1, uom="B", reason_name="x")
    builder.staged_line(2, uom="B", category="x")
    assert sorted(
        to_multiset(master_data.master_fix_plan(spark, builder.write(tmp_path)))
    ) == [
        (1, "uom", "B", 0, 2),
        (2, "category", "x", 1, 1),
        (3, "reason", "x", 1, 0),
    ]


def test_suggests_top_three_names_by_edit_distance(spark, tmp_path):
    builder = SourceDataBuilder()
    vendors = [
        (1, "Acmé Mills"),
        (2, " acme mill "),
        (3, "Acme Mills"),
        (3, "Acne Mills"),
        (4, "Acme Hill"),
        (5, "Zed"),
    ]
    for master_id, name in vendors:
        builder.new("vendor", master_id, name=name)
    query_names = ["Acme Mills", "Acme Mills", "acme hil", "Z", "Nothing Like It"]
    for row_id, name in enumerate(query_names, 1):
        builder.staged_line(row_id, vendor_num="9", vendor_name=name)
    expected = set()
    for name, count in Counter(query_names).items():
        distances_by_id = defaultdict(list)
        for master_id, candidate in [*vendors, (511, "Acme Mills")]:
            distances_by_id[master_id].append(
                edit_distance(name.upper(), candidate.strip().upper())
            )
        nearest = sorted(
            (min(distances), master_id)
            for master_id, distances in distances_by_id.items()
            if min(distances) <= 2
        )
        expected |= {
            ("vendor", name, rank, match[1], match[0], count)
            for rank, match in enumerate(nearest[:3], 1)
        }
    assert (
        set(
            to_multiset(
                master_data.suggest_master_matches(spark, builder.write(tmp_path))
            )
        )
        == expected
    )


def test_duplicate_receipts_link_to_first_transaction_in_chain(spark, tmp_path):
    builder = SourceDataBuilder()
    for transaction_id, seconds in enumerate([0, 900, 900, 1800.5, 1801], 1):
        builder.transaction(
            transaction_id, po=1, transaction_date=NOW + timedelta(seconds=seconds)
        )
    duplicates_df = legacy_checks.suspected_double_receipts(
        spark, builder.write(tmp_path)
    )
    columns = (
        "transaction_id",
        "previous_transaction_id",
        "gap_seconds",
        "first_transaction_id",
    )
    assert set(to_multiset(duplicates_df, *columns)) == {
        (2, 1, 900, 1),
        (3, 2, 0, 1),
        (5, 4, 0, 4),
    }


def test_volume_estimates_are_within_three_percent(spark, medium):
    rows_by_month = defaultdict(list)
    for row in read_table(medium, "legacy_transactions"):
        if row["transaction_type"] == "RECEIVE":
            rows_by_month[f"{row['transaction_date']:%Y-%m}"].append(row)
            rows_by_month["all"].append(row)
    estimates = {
        row["receipt_month"]: row
        for row in collect_rows(planning.approx_conversion_volumes(spark, medium))
    }
    assert {month: row["row_count"] for month, row in estimates.items()} == {
        month: len(rows) for month, rows in rows_by_month.items()
    }
    for month, rows in rows_by_month.items():
        for metric, column in {
            "shipments": "shipment_header_id",
            "po_count": "po_header_id",
            "schedules": "po_line_location_id",
        }.items():
            assert estimates[month][metric] == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.03
            )


def test_lag_percentiles_are_within_error_bounds(spark, rough, receipts):
    lags = defaultdict(list)
    for row in receipts:
        lags[row["vendor_id"]].append(
            (row["creation_date"] - row["transaction_date"]) // timedelta(seconds=1)
        )
    vendors = collect_rows(planning.approx_entry_lag_percentiles(spark, rough))
    assert {vendor["vendor_id"] for vendor in vendors} == lags.keys() - {None}
    for vendor in vendors:
        sorted_lags = sorted(lags[vendor["vendor_id"]])
        assert (vendor["receipts"], vendor["max_lag"]) == (
            len(sorted_lags),
            sorted_lags[-1],
        )
        assert all(
            is_approx_quantile(
                vendor[f"lag_p{percentile}"], sorted_lags, percentile / 100
            )
            for percentile in (50, 95, 99)
        )


def test_dominant_keys_have_at_least_one_percent_of_rows(spark, rough):
    rows = read_table(rough, "legacy_transactions")
    columns = (
        "vendor_id",
        "vendor_site_id",
        "location_id",
        "po_header_id",
        "shipment_header_id",
    )
    counts = Counter(
        (column, row[column])
        for row in rows
        for column in columns
        if row[column] is not None
    )
    expected = {
        (*key, count, len(rows))
        for key, count in counts.items()
        if count * 100 >= len(rows)
    }
    assert set(to_multiset(planning.approx_dominant_keys(spark, rough))) == expected


def test_balanced_ranges_split_items_into_twelve_even_parts(spark, rough, receipts):
    ids_by_po_line = defaultdict(set)
    for conversion_id, *key in to_multiset(
        read_table(rough, "converted_po_lines"), "conversion_id", *PO_LINE_KEY
    ):
        ids_by_po_line[tuple(key)].add(conversion_id)
    sorted_ids = sorted(
        conv_id
        for key in to_multiset(receipts, *PO_LINE_KEY).elements()
        if None not in key
        for conv_id in ids_by_po_line[key]
    )
    ranges = sorted(to_multiset(planning.approx_balanced_ranges(spark, rough)))
    cumulative_count = 0
    assert [range_no for range_no, *_ in ranges] == list(range(1, 13)) and ranges[-1][
        1
    ] == sorted_ids[-1]
    for range_no, to_id, item_count, total in ranges:
        cumulative_count += item_count
        assert is_approx_quantile(to_id, sorted_ids, range_no / 12)
        assert (cumulative_count, total) == (
            bisect_right(sorted_ids, to_id),
            len(sorted_ids),
        )
