"""Data quality checks to run on the legacy data before conversion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import seconds_between
from carryover.functions.labels import first_matching_label
from carryover.operators.frames import create_literal_df, tagged_union, union_all
from carryover.operators.groups import (
    most_frequent,
    aggregate_per_key,
    hint_sort_merge,
    repartition_by_keys,
)
from carryover.operators.lineage import materialize
from carryover.operators.ordered import RunningWindow
from carryover.plans.legacy import (
    QUANTITY_TOLERANCE,
    LegacyTables,
    distinct_movements,
    distinct_receipts,
    is_receipt,
    master,
)
from carryover.sources.schemas import (
    ATTRIBUTE_BYTES,
    PO_LINE_KEY,
    QUANTITY_TOTAL_TYPE,
    shipment_attributes,
    transaction_attributes,
)

# For each table, maps its foreign key columns to the kind of master record they reference.
_PARTIES = {
    "vendor_id": "vendor",
    "vendor_site_id": "vendor_site",
    "employee_id": "person",
}
_MASTER_COLUMNS = {
    "legacy_transactions": {
        **_PARTIES,
        "location_id": "location",
        "deliver_to_location_id": "location",
        "reason_id": "reason",
    },
    "legacy_shipment_headers": {**_PARTIES, "payment_terms_id": "terms"},
    "legacy_shipment_lines": {
        "ship_to_location_id": "location",
        "category_id": "category",
        "item_id": "item",
    },
}

_IDS_PER_TASK = 500_000
_SALT_BUCKETS = 64


def find_orphan_references(legacy: LegacyTables) -> DataFrame:
    """Find orphaned foreign keys, with the count and lowest id of the rows that reference each one."""
    tables = {
        "legacy_transactions": legacy.transactions,
        "legacy_shipment_headers": legacy.shipment_headers,
        "legacy_shipment_lines": legacy.shipment_lines,
    }
    master_ids = legacy.masters.selectExpr("kind", "master_id AS missing_id")

    def count_orphans(table: str, ids: DataFrame) -> DataFrame:
        groups = ids.groupBy(
            F.lit(table).alias("table_name"), "column_name", "missing_id"
        )
        return groups.agg(
            F.count("*").alias("row_count"),
            F.min(tables[table].columns[0]).alias("first_id"),
        )

    def find_master_orphans(table: str, kinds: Mapping[str, str]) -> DataFrame:
        """Check references to the small master table. Anti-joining first leaves few rows to aggregate."""
        stack_args = ", ".join(
            f"'{column}', '{kind}', {column}" for column, kind in kinds.items()
        )
        ids = tables[table].selectExpr(
            "*", f"stack({len(kinds)}, {stack_args}) AS (column_name, kind, missing_id)"
        )
        return count_orphans(
            table,
            ids.where("missing_id IS NOT NULL").join(
                master_ids, ["kind", "missing_id"], "left_anti"
            ),
        )

    def find_table_orphans(
        table: str, column: str, parent_df: DataFrame, parent_key: str
    ) -> DataFrame:
        """Check references to a large table in fixed-size partitions. Salted pre-aggregation avoids hot-key skew."""
        id_column = tables[table].columns[0]
        row_count = tables[table].count()
        salt_expr = f"pmod(xxhash64({id_column}), {_SALT_BUCKETS}) AS share"
        ids = (
            tables[table]
            .where(F.isnotnull(column))
            .selectExpr(id_column, f"{column} AS missing_id", salt_expr)
        )
        salted_groups = repartition_by_keys(
            ids, row_count // _IDS_PER_TASK, "missing_id", "share"
        ).groupBy("missing_id", "share")
        partial_counts = salted_groups.agg(
            F.count("*").alias("row_count"), F.min(id_column).alias("first_id")
        ).drop("share")
        combined = union_all(
            [
                partial_counts,
                parent_df.selectExpr(f"{parent_key} AS missing_id").dropna(),
            ]
        )
        totals = (
            repartition_by_keys(
                combined, (row_count + parent_df.count()) // _IDS_PER_TASK, "missing_id"
            )
            .groupBy("missing_id")
            .agg(
                F.expr("coalesce(sum(row_count), 0) AS row_count"),
                F.expr("min(first_id) AS first_id"),
                F.expr("count(*) > count(row_count) AS found"),
            )
        )
        label_exprs = (f"'{table}' AS table_name", f"'{column}' AS column_name")
        return totals.where("NOT found").selectExpr(
            *label_exprs, "missing_id", "row_count", "first_id"
        )

    orphans = [
        *[
            find_master_orphans(table, kinds)
            for table, kinds in _MASTER_COLUMNS.items()
        ],
        find_table_orphans(
            "legacy_transactions",
            "parent_transaction_id",
            legacy.transactions,
            "transaction_id",
        ),
        find_table_orphans(
            "legacy_transactions",
            "shipment_header_id",
            legacy.shipment_headers,
            "shipment_header_id",
        ),
        find_table_orphans(
            "legacy_transactions",
            "shipment_line_id",
            legacy.shipment_lines,
            "shipment_line_id",
        ),
        find_table_orphans(
            "legacy_transactions",
            "po_line_location_id",
            legacy.po_lines,
            "po_line_location_id",
        ),
        find_table_orphans(
            "legacy_shipment_lines",
            "shipment_header_id",
            legacy.shipment_headers,
            "shipment_header_id",
        ),
    ]
    return union_all(orphans)


def reconcile_received_quantities(
    po_lines: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compare each PO line's recorded received quantity with the net of its receipts, corrections and returns."""
    recorded = po_lines.select(
        *PO_LINE_KEY, F.zeroifnull("quantity_received").alias("stated")
    )
    combined = union_all(
        [recorded, distinct_movements(transactions, *PO_LINE_KEY)]
    ).dropna(subset=PO_LINE_KEY)
    totals = combined.groupBy(*PO_LINE_KEY).agg(
        F.count("transaction_id").alias("transactions"),
        F.zeroifnull(F.sum("change")).cast(QUANTITY_TOTAL_TYPE).alias("net_quantity"),
        F.max("stated").alias("stated_quantity"),
    )
    difference = (F.col("stated_quantity") - F.col("net_quantity")).cast(
        QUANTITY_TOTAL_TYPE
    )
    within_tolerance = F.abs(difference) < QUANTITY_TOLERANCE
    match_status = first_matching_label(
        {"no_po_line": difference.isNull(), "agrees": within_tolerance}, "differs"
    )
    return totals.withColumns({"difference": difference, "verdict": match_status})


def find_duplicate_receipts(
    transactions: DataFrame, within_seconds: int = 900
) -> DataFrame:
    """Find receipts at most ``within_seconds`` after another with the same vendor, schedule and quantity.

    Each suspected duplicate is returned with the id of the first receipt in its sequence.
    """
    match_keys = ("vendor_id", "po_line_location_id", "quantity")
    window = RunningWindow(match_keys, ["transaction_date", "transaction_id"])
    sort_key = F.struct("transaction_date", "transaction_id")
    receipts = window.slice(
        distinct_receipts(
            transactions.dropna(subset=match_keys), *match_keys, "transaction_date"
        )
    )
    gap_seconds = seconds_between("previous.transaction_date", "transaction_date")
    is_duplicate = (gap_seconds <= within_seconds).eqNullSafe(True)
    receipts = window.earlier_max(receipts, sort_key, "previous")
    receipts = window.earlier_max(receipts, F.when(~is_duplicate, sort_key), "first")
    return receipts.where(is_duplicate).select(
        "transaction_id",
        *match_keys,
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        F.floor(gap_seconds).cast("bigint").alias("gap_seconds"),
        F.col("first.transaction_id").alias("first_transaction_id"),
    )


def find_quantity_outliers(
    transactions: DataFrame,
    shipment_lines: DataFrame,
    factor: int = 10,
    min_receipts: int = 5,
) -> DataFrame:
    """Find receipts whose quantity is at least ``factor`` times above or below the item's exact (lower) median."""
    items = shipment_lines.where("item_id IS NOT NULL").select(
        "shipment_line_id", "item_id"
    )
    positive_receipts = distinct_receipts(
        transactions.where("quantity > 0"), "shipment_line_id", "quantity"
    )
    receipts = materialize(
        positive_receipts.join(hint_sort_merge(items), "shipment_line_id").drop(
            "shipment_line_id"
        )
    )
    window = RunningWindow(["item_id"], ["quantity"])
    histogram = window.slice(
        receipts.groupBy("item_id", "quantity").agg(F.count("*").alias("times"))
    )
    item_counts = aggregate_per_key(
        histogram, ["item_id"], F.sum("times").alias("item_receipts")
    )
    medians = materialize(
        window.earlier_sum(histogram, F.col("times"), "below")
        .join(item_counts.where(F.col("item_receipts") >= min_receipts), "item_id")
        .where("(item_receipts + 1) div 2 BETWEEN below + 1 AND below + times")
        .selectExpr("item_id", "quantity AS median_quantity", "item_receipts")
    )
    quantity = F.col("quantity")
    median = F.col("median_quantity")
    direction = first_matching_label(
        {"high": quantity >= median * factor, "low": quantity * factor <= median}
    )
    outliers = (
        receipts.join(medians, "item_id")
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )
    return outliers.select(
        "transaction_id",
        "item_id",
        "quantity",
        "median_quantity",
        "item_receipts",
        "direction",
    )


def get_receivers_as_of_receipt(
    transactions: DataFrame, masters: DataFrame
) -> DataFrame:
    """Look up the receiver version effective on each receipt's date. Each (employee, day) pair is resolved once."""
    with_receiver = transactions.where(
        is_receipt() & F.isnotnull("employee_id")
    ).withColumn("day", F.col("transaction_date").cast("date"))
    versions = master(
        masters,
        "person",
        "employee_id",
        name="name",
        person_type="person_type",
        start="start_date",
        until="end_date",
    ).withColumn("known", F.lit(True))
    is_effective = F.expr(
        "known AND day BETWEEN coalesce(date(start), day) AND coalesce(date(until), day)"
    )
    resolved = aggregate_per_key(
        with_receiver.select("employee_id", "day")
        .distinct()
        .join(versions, "employee_id", "left"),
        ["employee_id", "day"],
        F.count("known").alias("versions"),
        F.count_if(is_effective).alias("covering_versions"),
        F.max(F.when(is_effective, F.struct("start", "name", "person_type"))).alias(
            "version"
        ),
    )
    outcome = first_matching_label(
        {
            "unknown": F.expr("versions = 0"),
            "gap": F.expr("covering_versions = 0"),
            "found": F.expr("covering_versions = 1"),
        },
        otherwise="overlap",
    )
    receipts = with_receiver.select("transaction_id", "employee_id", "day").distinct()
    return receipts.join(
        resolved.withColumn("outcome", outcome), ["employee_id", "day"]
    ).selectExpr(
        "transaction_id",
        "employee_id",
        "outcome",
        "covering_versions",
        "version.name AS employee_name",
        "version.person_type AS person_type",
        "version.start AS version_start",
    )


def profile_attributes(
    transactions: DataFrame, shipment_headers: DataFrame, shipment_lines: DataFrame
) -> DataFrame:
    """Profile each free-text column: completeness, cardinality, maximum byte length and most frequent value."""
    deduplicated = transactions.select(
        "transaction_id", *transaction_attributes()
    ).distinct()
    attributes = {
        "legacy_transactions": deduplicated.drop("transaction_id"),
        "legacy_shipment_headers": shipment_headers.select(*shipment_attributes()),
        "legacy_shipment_lines": shipment_lines.select(*shipment_attributes()),
    }
    unpivoted = tagged_union(
        "table_name",
        {
            name: df.unpivot([], None, "column_name", "value")
            for name, df in attributes.items()
        },
    )
    zero_counts = create_literal_df(
        transactions.sparkSession,
        [
            {"table_name": name, "column_name": column, "times": 0}
            for name, df in attributes.items()
            for column in df.columns
        ],
        "table_name string, column_name string, times bigint",
    )
    value_counts = unpivoted.groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("times")
    )
    return (
        union_all([value_counts, zero_counts])
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(times) AS row_count"),
            F.expr("sum(if(value IS NOT NULL, times, 0)) AS filled_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("sum(if(value NOT RLIKE '[^0-9]', times, 0)) AS digit_count"),
            F.expr(
                f"sum(if(octet_length(value) > {ATTRIBUTE_BYTES}, times, 0)) AS too_wide_count"
            ),
            F.expr("max(octet_length(value)) AS max_bytes"),
            most_frequent("value", "times").alias("top_value"),
            F.expr("max(if(value IS NOT NULL, times, 0)) AS top_count"),
        )
    )
