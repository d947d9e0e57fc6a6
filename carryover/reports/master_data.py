"""Reports on gaps in the target master data, their impact on shipments, and fix priority."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover import status
from carryover.functions.text import format_template
from carryover.operators.frames import literal_array, create_literal_df, union_all
from carryover.operators.groups import top_n_per_key, aggregate_per_key
from carryover.operators.lineage import materialize
from carryover.operators.lookup import AMBIGUOUS, MISSING
from carryover.operators.similarity import match_by_edit_distance
from carryover.plans import lookups
from carryover.plans.lookups import ValidationRule, apply_rules
from carryover.plans.staging import SHIPMENT, Staging, without_attributes
from carryover.plans.target import Target

GAP_KEY = ("lookup", "legacy_value")

# Maps each master data rule to its reported lookup name and a template for the staged value that identifies a gap.
_GAP_BY_RULE = {
    lookups.VENDOR.name: ("vendor", "{vendor_num}"),
    lookups.VENDOR_SITE.name: ("vendor_site", "{vendor_num}/{vendor_site_code}"),
    lookups.SHIP_TO.name: ("location", "{ship_to_location_code}"),
    lookups.LOCATION.name: ("location", "{location_code}"),
    lookups.DELIVER_TO.name: ("location", "{deliverto}"),
    lookups.EMPLOYEE.name: ("employee", "{employee_name}"),
    lookups.PAYMENT_TERMS.name: ("payment_terms", "{payment_terms}"),
    lookups.CATEGORY.name: ("category", "{category}"),
    lookups.UOM.name: ("uom", "{uom}"),
    lookups.REASON.name: ("reason", "{reason_name}"),
}


def _find_shipment_gaps(staging: Staging, target: Target) -> DataFrame:
    """Count missing and ambiguous lookups in pending rows, per shipment and gap."""

    def get_lookup_outcomes(
        df: DataFrame, all_rules: tuple[ValidationRule, ...]
    ) -> DataFrame:
        rules = [rule for rule in all_rules if rule.name in _GAP_BY_RULE]
        outcome_structs = [
            F.struct(
                F.lit(_GAP_BY_RULE[rule.name][0]).alias("lookup"),
                format_template(_GAP_BY_RULE[rule.name][1]).alias("legacy_value"),
                F.col(rule.outcome_column).alias("outcome"),
            )
            for rule in rules
        ]
        return apply_rules(df, target, *rules).select(
            SHIPMENT, F.inline(F.array(*outcome_structs))
        )

    pending = staging.where(status.is_pending()).map(without_attributes)
    outcome = F.col("outcome")
    outcomes = union_all(
        [
            get_lookup_outcomes(pending.headers, lookups.HEADER_RULES),
            get_lookup_outcomes(pending.lines, lookups.LINE_RULES),
        ]
    )
    return materialize(
        outcomes.where(outcome.isin(MISSING, AMBIGUOUS))
        .groupBy(SHIPMENT, *GAP_KEY)
        .agg(
            F.count_if(outcome == MISSING).alias("missing"),
            F.count_if(outcome == AMBIGUOUS).alias("ambiguous"),
        )
    )


def _with_gap_count(shipment_gaps: DataFrame) -> DataFrame:
    return shipment_gaps.join(
        aggregate_per_key(shipment_gaps, [SHIPMENT], F.count("*").alias("gap_count")),
        SHIPMENT,
    )


def rank_gaps_by_impact(staging: Staging, target: Target) -> DataFrame:
    """Rank missing or ambiguous master records by the number of pending shipments they block."""
    gaps = materialize(
        _with_gap_count(_find_shipment_gaps(staging, target))
        .groupBy(*GAP_KEY)
        .agg(
            F.sum("missing").alias("missing_count"),
            F.sum("ambiguous").alias("ambiguous_count"),
            F.count("*").alias("shipments"),
            F.expr("count_if(gap_count = 1) AS sole_cause_shipments"),
        )
    )
    # k distinct counts require k * k / 2 blocked shipments, so the histogram is small enough for a global window.
    histogram = gaps.groupBy("shipments").count()
    ranks = histogram.selectExpr(
        "shipments",
        "sum(count) OVER (ORDER BY shipments DESC) - count + 1 AS impact_rank",
    )
    return gaps.join(ranks, "shipments").select(*gaps.columns, "impact_rank")


def plan_master_fixes(
    staging: Staging, target: Target, max_steps: int = 20
) -> DataFrame:
    """Order master data fixes greedily, so that each unblocks the most shipments given the previous fixes.

    Shipments with identical gaps are grouped, and those with more than ``max_steps`` gaps are filtered out
    because they cannot be unblocked. Each step therefore scans a small table of gap sets and collects only
    the selected gap to the driver.
    """
    shipment_gaps = _find_shipment_gaps(staging, target)
    # The struct's field order defines the tie-breakers: shipment count descending, then lookup and legacy value.
    gaps = materialize(
        shipment_gaps.groupBy(*GAP_KEY).agg(
            F.struct((-F.count("*")).alias("fewer"), *GAP_KEY).alias("gap")
        )
    )
    fixable = (
        _with_gap_count(shipment_gaps)
        .where(F.col("gap_count") <= max_steps)
        .join(gaps, list(GAP_KEY))
    )
    shipments = fixable.groupBy(SHIPMENT).agg(
        F.sort_array(F.collect_list("gap")).alias("gaps")
    )
    gap_sets = shipments.groupBy("gaps").count()
    # If no fix unblocks a shipment, fall back to the highest-ranked remaining gap, always in the top max_steps.
    fallbacks = (
        gaps.orderBy("gap")
        .limit(max_steps)
        .selectExpr("array(gap) AS gaps", "0L AS count")
    )
    candidates = materialize(gap_sets.unionByName(fallbacks))
    blocked_count = shipment_gaps.select(SHIPMENT).distinct().count()
    fixed = []
    plan = []
    for step_no in range(1, max_steps + 1):
        unfixed = F.array_except(
            "gaps",
            literal_array(fixed, "fewer bigint, lookup string, legacy_value string"),
        )
        single_gap_sets = candidates.withColumn("unfixed", unfixed).where(
            "size(unfixed) = 1"
        )
        gains = single_gap_sets.groupBy(F.expr("unfixed[0] AS gap")).agg(
            F.expr("sum(count) AS freed")
        )
        best = gains.orderBy(F.desc("freed"), "gap").first()
        if best is None:
            break
        fixed.append(best.gap.asDict())
        blocked_count -= best.freed
        plan.append(
            {
                "step_no": step_no,
                **fixed[-1],
                "freed_shipments": best.freed,
                "still_blocked": blocked_count,
            }
        )
    schema = "step_no int, lookup string, legacy_value string, freed_shipments bigint, still_blocked bigint"
    return create_literal_df(shipment_gaps.sparkSession, plan, schema)


def suggest_similar_names(
    staging: Staging, target: Target, limit: int = 3
) -> DataFrame:
    """Suggest target master records for unmatched vendors and employees by fuzzy matching on name."""
    pending = staging.where(status.is_pending()).records(
        "vendor_num",
        "vendor_name",
        "vendor_id_r12",
        "employee_number",
        "employee_name",
        "employee_id_r12",
    )
    outcomes = apply_rules(
        pending, target, lookups.VENDOR, lookups.EMPLOYEE
    ).selectExpr(
        f"stack(2, 'vendor', vendor_name, {lookups.VENDOR.outcome_column}, "
        f"'person', employee_name, {lookups.EMPLOYEE.outcome_column}) AS (kind, legacy_name, outcome)"
    )
    unmatched = outcomes.where(F.col("outcome") == MISSING)
    unmatched_counts = unmatched.groupBy("kind", "legacy_name").agg(
        F.count("*").alias("staged_rows")
    )
    unmatched_names = materialize(
        unmatched_counts.withColumn("sought", F.upper(F.trim("legacy_name")))
    )
    target_names = target.masters.where(
        "kind IN ('vendor', 'person') AND name IS NOT NULL"
    ).selectExpr("kind", "upper(trim(name)) AS known", "master_id AS target_id")
    # Among records that share a name, only the lowest `limit` ids can be suggested.
    candidates = top_n_per_key(
        target_names.distinct(), ["kind", "known"], ["target_id"], limit, "place"
    )
    distances = (
        match_by_edit_distance(unmatched_names, target_names, "kind")
        .join(candidates, ["kind", "known"])
        .groupBy("kind", "sought", "target_id")
        .agg(F.min("distance").alias("distance"))
    )
    top_matches = top_n_per_key(
        distances, ["kind", "sought"], ["distance", "target_id"], limit, "suggestion_no"
    )
    return unmatched_names.join(top_matches, ["kind", "sought"]).select(
        "kind", "legacy_name", "suggestion_no", "target_id", "distance", "staged_rows"
    )
