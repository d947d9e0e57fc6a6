"""Control totals and reconciliations for finance sign-off of the conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover import status
from carryover.functions.labels import first_matching_label
from carryover.operators.frames import union_all
from carryover.operators.groups import aggregate_per_key
from carryover.operators.lineage import materialize
from carryover.operators.ordered import RunningWindow
from carryover.plans import legacy
from carryover.plans.target import (
    Target,
    inventory_period_covers,
    is_open_purchasing_period,
    is_receiving_organization,
    purchasing_period_covers,
)
from carryover.sources.schemas import PO_LINE_KEY, QUANTITY_TOTAL_TYPE

# Maps each aging bucket to its inclusive upper bound in days.
_AGING_BUCKETS = {"0-30": 30, "31-90": 90, "91-180": 180, "181-365": 365}


def compute_unbilled_aging(
    po_lines: DataFrame, transactions: DataFrame, as_of: Column
) -> DataFrame:
    """Sum received but unbilled quantities per vendor and UOM, bucketed by the age of each PO line's latest receipt."""
    unbilled = (
        legacy.get_unsettled_po_lines(po_lines)
        .where(legacy.open_quantity() > 0)
        .dropna(subset=PO_LINE_KEY)
    )
    sort_key = F.struct(
        (-legacy.open_quantity()).alias("minus_open"), F.isnull("uom_code"), "uom_code"
    )
    deduplicated_lines = unbilled.groupBy(*PO_LINE_KEY).agg(
        F.min(sort_key).alias("line")
    )
    latest_receipts = (
        transactions.where(legacy.is_receipt())
        .groupBy(*PO_LINE_KEY)
        .agg(
            F.max_by("vendor_id", "transaction_id").alias("vendor_id"),
            F.max_by(F.col("transaction_date").cast("date"), "transaction_id").alias(
                "received_on"
            ),
        )
    )
    age = F.datediff(as_of.cast("date"), "received_on")
    bucket = first_matching_label(
        {
            "no receipt": age.isNull(),
            **{name: age <= days for name, days in _AGING_BUCKETS.items()},
        },
        "over 365",
    )
    joined = deduplicated_lines.join(latest_receipts, list(PO_LINE_KEY), "left")
    bucket_totals = joined.groupBy(
        "vendor_id", "line.uom_code", bucket.alias("age_band")
    ).agg(
        F.count("*").alias("po_lines"),
        F.sum(-F.col("line.minus_open"))
        .cast(QUANTITY_TOTAL_TYPE)
        .alias("open_quantity"),
    )
    total = F.sum("open_quantity").over(Window.partitionBy("vendor_id", "uom_code"))
    return bucket_totals.withColumn(
        "share", F.col("open_quantity").cast("double") / total.cast("double")
    )


def check_receipt_periods(transactions: DataFrame, target: Target) -> DataFrame:
    """Check whether the purchasing and inventory periods are open for each receipt date."""
    day = F.col("receipt_day")
    receipts = legacy.distinct_receipts(
        transactions, F.col("transaction_date").cast("date").alias("receipt_day")
    )
    daily_counts = (
        receipts.groupBy(day)
        .agg(F.count("*").alias("receipts"))
        .withColumn("year", F.year(day))
    )
    receiving_orgs = target.masters.where(is_receiving_organization(target.settings))
    org_ids = receiving_orgs.selectExpr("master_id AS parent_id")
    periods = union_all(
        [
            target.masters.where(
                is_open_purchasing_period()
                & (F.col("parent_id") == target.id("books_id"))
            ),
            target.master("inventory_period").join(org_ids, "parent_id", "left_semi"),
        ]
    )
    # Explode each period into one row per year to turn the range join into an equi-join.
    periods_by_year = periods.withColumn(
        "year", F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
    )

    def has_matching_period(kind: str, covers_day: Column) -> Column:
        return F.count_if((F.col("kind") == kind) & covers_day) > 0

    return (
        daily_counts.join(periods_by_year, "year", "left")
        .groupBy(day, "receipts")
        .agg(
            has_matching_period("ledger_period", purchasing_period_covers(day)).alias(
                "purchasing_open"
            ),
            has_matching_period("inventory_period", inventory_period_covers(day)).alias(
                "inventory_open"
            ),
        )
    )


def check_over_receipts(
    staged_lines: DataFrame, target_po_lines: DataFrame
) -> DataFrame:
    """For each validated line, check whether its schedule's running total received exceeds the ordered quantity."""
    schedule_key = "po_line_location_id_r12"
    validated = staged_lines.where(
        status.has_status(status.VALIDATED) & F.isnotnull(schedule_key)
    )
    window = RunningWindow([schedule_key], ["row_id"])
    lines = window.slice(
        validated.select(
            "row_id", schedule_key, F.zeroifnull("receipt_quantity").alias("own")
        )
    )
    schedules = aggregate_per_key(
        target_po_lines.withColumnRenamed("po_line_location_id", schedule_key),
        [schedule_key],
        F.max("quantity").alias("ordered_quantity"),
        F.max("quantity_received").alias("received"),
    )
    running_total = (F.zeroifnull("received") + F.col("before") + F.col("own")).cast(
        QUANTITY_TOTAL_TYPE
    )
    excess = (running_total - F.col("ordered_quantity")).cast(QUANTITY_TOTAL_TYPE)
    return (
        window.earlier_sum(lines, F.col("own"), "before")
        .join(schedules, schedule_key, "left")
        .select(
            "row_id",
            schedule_key,
            "ordered_quantity",
            running_total.alias("total_after"),
            first_matching_label(
                {"unknown": excess.isNull(), "over": excess > 0}, "fits"
            ).alias("verdict"),
            F.when(excess > 0, excess).alias("excess"),
        )
    )


def reconcile_source_to_target(
    staged_lines: DataFrame, target_receipts: DataFrame
) -> DataFrame:
    """For each legacy shipment line, check that successful staged rows reached the target exactly once and in full."""
    is_success = status.has_status(status.SUCCESS)
    source_lines = staged_lines.where(status.has_status(*status.LOADED)).select(
        "shipment_line_id",
        F.when(is_success, F.zeroifnull("receipt_quantity")).alias("source"),
        (~is_success).alias("waiting"),
    )
    target_lines = target_receipts.where(
        legacy.is_receipt() & F.isnotnull("interface_source_line_id")
    ).select(
        F.col("interface_source_line_id").alias("shipment_line_id"),
        F.zeroifnull("quantity").alias("target"),
    )
    line_totals = (
        union_all([source_lines, target_lines])
        .groupBy("shipment_line_id")
        .agg(
            F.count("source").alias("source_rows"),
            F.count("target").alias("target_rows"),
            F.zeroifnull(F.sum("source")).alias("source_quantity"),
            F.zeroifnull(F.sum("target")).alias("target_quantity"),
            F.bool_or("waiting").alias("waiting"),
        )
    )
    match_status = first_matching_label(
        {
            "missing": F.expr("target_rows = 0"),
            "loaded_twice": F.expr("target_rows > 1"),
            "in_flight": F.expr("source_rows = 0 AND waiting"),
            "unexpected": F.expr("source_rows = 0"),
            "quantity_differs": F.expr("source_quantity <> target_quantity"),
        },
        otherwise="matched",
    )
    return (
        line_totals.where("source_rows + target_rows > 0")
        .withColumn("verdict", match_status)
        .drop("waiting")
    )


def reconcile_po_balances(po_lines: DataFrame, target: Target) -> DataFrame:
    """For each open PO schedule, compare the expected quantity with the quantity received in the target."""
    join_keys = ["po_number", "line_num", "shipment_num"]
    expected = (
        legacy.get_open_po_lines(po_lines)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max(legacy.receipt_quantity()).alias("due_quantity"))
    )
    schedules = target.po_lines.groupBy(*join_keys).agg(
        F.count_distinct("po_line_location_id").alias("schedules"),
        F.max(F.zeroifnull("quantity_received")).alias("received"),
    )
    received = F.col("received")
    shortfall = F.col("due_quantity") - F.col("received")
    match_status = first_matching_label(
        {
            "no_schedule": F.isnull("schedules"),
            "ambiguous": F.col("schedules") > 1,
            "balanced": F.abs(shortfall) < legacy.QUANTITY_TOLERANCE,
            "not_received": received == 0,
            "short": shortfall > 0,
        },
        otherwise="over",
    )
    return expected.join(schedules, join_keys, "left").select(
        *join_keys,
        "due_quantity",
        F.zeroifnull("schedules").alias("schedules"),
        F.when(F.col("schedules") == 1, received).alias("target_quantity"),
        match_status.alias("verdict"),
    )


def find_late_activity(staged_lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarize the receipts, corrections and returns entered after each PO line's last loaded transaction."""
    last_loaded = aggregate_per_key(
        staged_lines.where(status.has_status(*status.LOADED)),
        PO_LINE_KEY,
        F.max("transaction_id").alias("sent_transaction_id"),
    )
    late_activity = transactions.join(last_loaded, list(PO_LINE_KEY)).where(
        "transaction_id > sent_transaction_id"
    )
    group_keys = [*PO_LINE_KEY, "sent_transaction_id"]
    columns = [*group_keys, "transaction_date", "creation_date"]
    # Materialize first: AQE will not split a skewed join if a downstream aggregate can reuse its partitioning.
    late_activity = materialize(
        late_activity.select("transaction_id", "transaction_type", "quantity", *columns)
    )
    return (
        legacy.distinct_movements(late_activity, *columns)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("later_transactions"),
            F.sum("change").cast(QUANTITY_TOTAL_TYPE).alias("net_change"),
            F.max("creation_date").alias("last_entered"),
            F.expr(
                "count_if(date(creation_date) > date(transaction_date)) AS backdated"
            ),
        )
    )
