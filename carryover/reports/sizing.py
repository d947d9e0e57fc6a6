"""Sizing estimates for planning the conversion, computed with fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import year_month, seconds_between
from carryover.operators.frames import create_literal_df, union_all
from carryover.operators.lineage import store
from carryover.plans.legacy import distinct_receipts, is_receipt
from carryover.sources.schemas import PO_LINE_KEY

_DISTINCT_COUNTS = {
    "shipments": "shipment_header_id",
    "po_count": "po_header_id",
    "schedules": "po_line_location_id",
}
_KEY_COLUMNS = (
    "vendor_id",
    "vendor_site_id",
    "location_id",
    "po_header_id",
    "shipment_header_id",
)

# A theta sketch with 2^14 entries is exact up to that cardinality, with a 0.8% standard error above it.
_THETA_LOG_ENTRIES = 14
# Limits the rank error of a percentile to 1/2000 of the row count.
_PERCENTILE_ACCURACY = 2000


def estimate_monthly_volumes(transactions: DataFrame) -> DataFrame:
    """Count receipt rows and estimate distinct shipments, purchase orders and schedules per month.

    The monthly sketches are merged to produce the 'all' row.
    """
    monthly_sketches = (
        transactions.where(is_receipt())
        .groupBy(year_month("transaction_date").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.theta_sketch_agg(column, _THETA_LOG_ENTRIES).alias(name)
                for name, column in _DISTINCT_COUNTS.items()
            ],
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _THETA_LOG_ENTRIES)).alias(name)
        for name in _DISTINCT_COUNTS
    ]
    exploded = monthly_sketches.withColumn(
        "receipt_month", F.explode(F.array("month", F.lit("all")))
    )
    return exploded.groupBy("receipt_month").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def estimate_entry_lags(transactions: DataFrame) -> DataFrame:
    """Estimate per-vendor percentiles of the lag, in seconds, between a receipt's transaction and creation dates."""
    lag = F.floor(seconds_between("transaction_date", "creation_date")).cast("bigint")
    receipts = distinct_receipts(
        transactions.where("vendor_id IS NOT NULL"), "vendor_id", lag.alias("lag")
    )
    lag_stats = receipts.groupBy("vendor_id").agg(
        F.count("*").alias("receipts"),
        F.max("lag").alias("max_lag"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
            "lags"
        ),
    )
    return lag_stats.selectExpr(
        "* EXCEPT (lags)",
        "lags[0] AS lag_p50",
        "lags[1] AS lag_p95",
        "lags[2] AS lag_p99",
    )


def find_hot_keys(transactions: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return key values that account for at least ``min_percent`` percent of all transactions.

    A frequent-items sketch yields a few hundred candidates per column with no false negatives. Only those
    are then counted, which avoids shuffling millions of low-frequency order and shipment keys.
    """
    (candidates,) = transactions.freqItems(
        list(_KEY_COLUMNS), min_percent / 200
    ).collect()
    total_rows = transactions.count()
    candidate_exprs = []
    for column, values in zip(_KEY_COLUMNS, candidates):
        in_list = (
            ", ".join(str(value) for value in values if value is not None) or "NULL"
        )
        candidate_exprs.append(
            f"if({column} IN ({in_list}), {column}, NULL) AS {column}"
        )
    values = (
        transactions.selectExpr(*candidate_exprs)
        .unpivot([], None, "column_name", "key_value")
        .dropna()
    )
    key_counts = values.groupBy("column_name", "key_value").agg(
        F.count("*").alias("estimated_rows")
    )
    hot_keys = key_counts.where(
        F.col("estimated_rows") * 100 >= total_rows * min_percent
    )
    return hot_keys.withColumn("total_rows", F.lit(total_rows).cast("bigint"))


def compute_balanced_ranges(
    po_lines: DataFrame, transactions: DataFrame, num_ranges: int = 12
) -> DataFrame:
    """Split conversion ids into ranges with roughly equal receipt counts, and report each range's exact count."""
    po_line_keys = po_lines.select("conversion_id", *PO_LINE_KEY).distinct()
    receipts = store(
        distinct_receipts(transactions, *PO_LINE_KEY)
        .join(po_line_keys, list(PO_LINE_KEY))
        .select("conversion_id")
    )
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    ((upper_bounds,),) = receipts.rows.agg(
        F.percentile_approx("conversion_id", quantiles, _PERCENTILE_ACCURACY)
    ).collect()
    bounds_df = create_literal_df(
        po_lines.sparkSession,
        [
            {"range_no": i, "to_id": bound}
            for i, bound in enumerate(upper_bounds or [], 1)
        ],
        "range_no int, to_id bigint",
    )
    range_no = sum(
        ((F.col("conversion_id") > bound).cast("int") for bound in upper_bounds or []),
        F.lit(1),
    )
    return (
        union_all([bounds_df, receipts.rows.withColumn("range_no", range_no)])
        .groupBy("range_no")
        .agg(
            F.max("to_id").alias("to_id"),
            F.count("conversion_id").alias("item_count"),
            F.lit(receipts.count).cast("bigint").alias("total_items"),
        )
    )
