"""Dependency analysis across orders, shipments and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.operators.frames import union_all
from carryover.operators.graph import (
    find_bridging_links,
    resolve_parent_chains,
    connected_components,
    find_nearest_origins,
)
from carryover.operators.groups import distinct_keys, aggregate_per_key
from carryover.operators.lineage import materialize
from carryover.plans.extract import get_reprocess_shipments
from carryover.plans.legacy import distinct_receipts, is_receipt
from carryover.plans.staging import SHIPMENT, Staging


def assign_conversion_batches(transactions: DataFrame) -> DataFrame:
    """Group orders connected by shared shipments into batches, and return each order's batch id and batch size."""
    receipts = distinct_receipts(
        transactions.where("po_header_id IS NOT NULL"), "po_header_id", SHIPMENT
    )
    links = materialize(
        receipts.groupBy(
            F.col("po_header_id").alias("node"), F.col(SHIPMENT).alias("via")
        ).count()
    )
    order_edges = materialize(
        find_bridging_links(links)
        .where("node <> hub")
        .selectExpr("node", "hub AS neighbour")
    )
    # Count each shipment only under its lowest order id, so summing over a batch does not double-count it.
    order_counts = union_all(
        [
            links.selectExpr("node", "1 AS shipments", "count AS receipts"),
            order_edges.selectExpr("node", "-1 AS shipments"),
        ]
    )
    orders = materialize(
        order_counts.groupBy("node")
        .agg(F.sum("shipments").alias("shipments"), F.sum("receipts").alias("receipts"))
        .join(connected_components(order_edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    batches = aggregate_per_key(
        orders,
        ["component"],
        F.min("node").alias("batch_id"),
        F.count("*").alias("batch_orders"),
        F.sum("shipments").alias("batch_shipments"),
        F.sum("receipts").alias("batch_receipts"),
    )
    return (
        orders.selectExpr("node AS po_header_id", "component")
        .join(batches, "component")
        .drop("component")
    )


def find_reprocess_impact(staging: Staging, transactions: DataFrame) -> DataFrame:
    """Find the shipments reachable through shared orders from the shipments marked for re-extraction."""
    receipts = transactions.where(is_receipt() & F.isnotnull("po_header_id"))
    links = materialize(
        receipts.selectExpr("po_header_id AS node", f"{SHIPMENT} AS via").distinct()
    )
    reprocess_shipments = get_reprocess_shipments(staging).selectExpr(
        f"{SHIPMENT} AS via"
    )
    seeds = materialize(
        links.join(reprocess_shipments, "via")
        .groupBy("node")
        .agg(F.min("via").alias("origin"))
    )
    reachable_orders = find_nearest_origins(
        materialize(find_bridging_links(links)), seeds
    )
    paths = union_all(
        [
            reprocess_shipments.selectExpr("via", "0 AS hops", "via AS origin"),
            links.join(reachable_orders, "node").selectExpr(
                "via", "hops + 1 AS hops", "origin"
            ),
        ]
    )
    shortest_paths = paths.groupBy(F.col("via").alias(SHIPMENT)).agg(
        F.min(F.struct("hops", "origin")).alias("path")
    )
    loaded_shipments = distinct_keys(
        staging.lines.where(status.has_status(*status.LOADED)), SHIPMENT
    )
    return shortest_paths.join(
        loaded_shipments.withColumn("loaded", F.lit(True)), SHIPMENT, "left"
    ).selectExpr(
        SHIPMENT,
        "path.hops AS hops",
        "path.origin AS origin_shipment_id",
        "loaded IS NOT NULL AS loaded",
    )


def find_transaction_roots(transactions: DataFrame) -> DataFrame:
    """Resolve each transaction's parent chain to its root transaction, if it has one."""
    nodes = transactions.selectExpr(
        "transaction_id AS node",
        "parent_transaction_id AS parent",
        "transaction_type AS label",
    )
    return resolve_parent_chains(nodes.distinct()).selectExpr(
        "node AS transaction_id",
        "outcome",
        "root AS root_transaction_id",
        "root_label AS root_type",
        "depth",
    )
