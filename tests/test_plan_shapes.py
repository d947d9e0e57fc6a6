"""Check physical plans for performance problems that run times on small tables would not reveal."""

import pytest
from pyspark.sql import functions as F

from carryover.operators.groups import top_n_per_key, aggregate_per_key
from carryover.operators.ranges import IdRange
from carryover.plans.extract import work_rows
from carryover.plans.legacy import LegacyTables, get_open_po_lines
from carryover.plans.lookups import PO_HEADER, apply_rules
from carryover.plans.staging import Staging
from carryover.plans.target import Target
from carryover.plans.validate import propagate_shipment_failures
from carryover.queries.catalog import QUERIES
from carryover.queries.common import CUTOVER_SETTINGS
from carryover.session import SESSION_DEFAULTS
from carryover.sources.tables import Tables
from tests.support import configured, read_tables, write_tables

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plain(spark):
    """Return a session without the library's adaptive query execution (AQE) settings."""
    session = spark.newSession()
    for conf_key in SESSION_DEFAULTS:
        if "adaptive" in conf_key:
            session.conf.unset(conf_key)
    return session


def test_join_to_per_key_aggregate_uses_skew_join(spark, plan_of):
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    with configured(spark, NO_BROADCAST_CONF | SKEW_JOIN_CONF):
        joined_df = df.join(
            aggregate_per_key(df, ["key"], F.max("id").alias("latest")), "key", "left"
        )
        assert len(joined_df.collect()) == 40_000
        assert "skew=true" in plan_of(joined_df)


def test_po_lookup_uses_skew_join_on_external_session(plain, small, tmp_path, plan_of):
    tables = read_tables(small)
    for line in tables["staged_lines"][300:]:
        line.update(
            process_status="new", po_number=tables["target_po_lines"][0]["po_number"]
        )
    with configured(plain, NO_BROADCAST_CONF | SKEW_JOIN_CONF):
        sources = Tables(plain, write_tables(tmp_path, tables))
        lines_df = sources.read("staged_lines").repartition(4, "row_id")
        result_df = (
            apply_rules(lines_df, Target(sources, CUTOVER_SETTINGS), PO_HEADER)
            .groupBy("po_number")
            .agg(F.sum("row_id"))
        )
        assert result_df.collect() and "skew=true" in plan_of(result_df)


def test_shipment_failure_propagation_uses_skew_join_on_external_session(
    plain, small, tmp_path, plan_of
):
    tables = read_tables(small)
    for line in tables["staged_lines"][300:]:
        line["shipment_header_id"] = tables["staged_headers"][0]["shipment_header_id"]
    with configured(plain, NO_BROADCAST_CONF | SKEW_JOIN_CONF):
        staging = Staging.read(Tables(plain, write_tables(tmp_path, tables))).map(
            lambda df: df.repartition(4)
        )
        empty_staging = staging.map(lambda df: df.limit(0))
        propagated, _ = propagate_shipment_failures(
            staging, empty_staging, empty_staging.headers
        )
        assert len(propagated.lines.collect()) == len(
            tables["staged_lines"]
        ) and "skew=true" in plan_of(propagated.lines)


def test_id_bounds_from_transactions_are_pushed_down_to_related_scans(
    spark, tiny, plan_of
):
    legacy = LegacyTables.read(Tables(spark, tiny))
    id_exprs = (
        "id AS po_line_location_id",
        "id + 10 AS shipment_header_id",
        "id + 20 AS shipment_line_id",
    )
    pruned = legacy.around(spark.range(5, 8).selectExpr(*id_exprs))
    with configured(spark, NO_BROADCAST_CONF):
        assert "GreaterThanOrEqual(po_line_location_id,5)" in plan_of(pruned.po_lines)
        assert "LessThanOrEqual(shipment_header_id,17)" in plan_of(
            pruned.shipment_headers
        )
        assert "GreaterThanOrEqual(shipment_line_id,25)" in plan_of(
            pruned.shipment_lines
        )


def test_check_already_loaded_limits_shuffle_count(spark, tiny, plan_of):
    with configured(spark, NO_BROADCAST_CONF):
        assert (
            plan_of(QUERIES["check_already_loaded"](spark, tiny)).count("Exchange") <= 8
        )


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    assert "row_number(), 3, Partial" in plan_of(
        top_n_per_key(df, ["key"], ["id"], 3, "place")
    )


def test_extraction_filters_are_pushed_down(spark, tiny, plan_of):
    legacy = LegacyTables.read(Tables(spark, tiny))
    with configured(spark, NO_BROADCAST_CONF):
        plan = plan_of(
            work_rows(
                legacy,
                get_open_po_lines(legacy.po_lines).where(
                    IdRange(5, 9).holds("conversion_id")
                ),
            )
        )
    for predicate in (
        "EqualTo(transaction_type,RECEIVE)",
        "EqualTo(cancel_flag,N)",
        "LessThanOrEqual(conversion_id,9)",
    ):
        assert predicate in plan
    assert "EqualTo(process_status,SUCCESS)" in plan
    assert "Broadcast" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "check_already_loaded",
        "lookup_category",
        "receipt_period_check",
        "receiver_at_receipt_time",
        "stale_target_ids",
    ],
)
def test_lookups_work_without_broadcasts_and_prune_attribute_columns(
    spark, tiny, plan_of, name
):
    with configured(spark, NO_BROADCAST_CONF):
        plan = plan_of(QUERIES[name](spark, tiny))
    for forbidden in (
        "Broadcast",
        "Cartesian",
        "SinglePartition",
        "Python",
        "attribute",
    ):
        assert forbidden not in plan
