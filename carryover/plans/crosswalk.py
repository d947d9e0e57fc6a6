"""Map legacy master ids directly to target ids, bypassing staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import is_effective_at, is_on_or_before_end
from carryover.functions.labels import first_matching_label
from carryover.operators.frames import union_all
from carryover.operators.groups import top_n_per_key
from carryover.operators.lookup import (
    SKIPPED,
    lookup_unique_match,
    classify_match_count,
)
from carryover.plans import lookups
from carryover.plans.target import Target, is_kind

UNKNOWN = "unknown"

# Master kind -> (lookup rule, transaction foreign key, master column for each rule input).
_CROSSWALKS = {
    "vendor": (lookups.VENDOR, "vendor_id", ("code", "name")),
    "location": (lookups.LOCATION, "location_id", ("code",)),
    "person": (lookups.EMPLOYEE, "employee_id", ("code", "name")),
    "reason": (lookups.REASON, "reason_id", ("name",)),
}


def build_master_crosswalk(
    legacy_masters: DataFrame, transactions: DataFrame, target: Target
) -> DataFrame:
    """Apply the validation lookup to each legacy master's latest version and count the transactions referencing it."""

    def resolve_target_ids(
        kind: str, rule: lookups.LookupRule, source_cols: tuple[str, ...]
    ) -> DataFrame:
        (target_id_col,) = rule.fills
        versions = legacy_masters.where(is_kind(kind))
        latest = top_n_per_key(
            versions, ["master_id"], [F.desc_nulls_last("start_date")], 1, "place"
        )
        input_exprs = [
            f"{source} AS {alias}" for source, alias in zip(source_cols, rule.inputs)
        ]
        lookup_input = latest.selectExpr(
            "kind",
            "master_id AS legacy_id",
            f"CAST(NULL AS BIGINT) AS {target_id_col}",
            *input_exprs,
        )
        return lookups.apply_rules(lookup_input, target, rule).selectExpr(
            "kind",
            "legacy_id",
            f"{rule.outcome_column} AS outcome",
            f"{target_id_col} AS target_id",
        )

    id_exprs = [f"{column} AS {kind}" for kind, (_, column, _) in _CROSSWALKS.items()]
    references = transactions.selectExpr("transaction_id", *id_exprs)
    usage_counts = (
        references.distinct()
        .unpivot([], list(_CROSSWALKS), "kind", "legacy_id")
        .groupBy("kind", "legacy_id")
        .count()
    )
    masters = union_all(
        resolve_target_ids(kind, rule, source_cols)
        for kind, (rule, _, source_cols) in _CROSSWALKS.items()
    )
    with_counts = masters.join(usage_counts, ["kind", "legacy_id"], "left")
    return with_counts.selectExpr(
        *masters.columns, "coalesce(count, 0) AS transactions"
    )


def translate_items(
    shipment_lines: DataFrame, legacy_masters: DataFrame, target: Target
) -> DataFrame:
    """Look up the target item for each legacy shipment line, matching on both item segments."""
    segment_cols = {"segment1": "code", "segment2": "code2"}
    df = lookup_unique_match(
        shipment_lines,
        legacy_masters.where(is_kind("item")),
        {"item_id": "master_id"},
        segment_cols,
        "old",
    )
    df = lookup_unique_match(
        df, target.master("item"), segment_cols, {"item_id_r12": "master_id"}, "new"
    )
    outcome = first_matching_label(
        {SKIPPED: F.isnull("item_id"), UNKNOWN: F.expr("NOT old <=> 1")},
        classify_match_count("new"),
    )
    return df.select(
        "shipment_line_id", "item_id", outcome.alias("outcome"), "item_id_r12"
    )


def translate_users(
    shipment_headers: DataFrame, legacy_masters: DataFrame, target: Target
) -> DataFrame:
    """Map each legacy shipment's ``last_updated_by`` to a target user, by both exact and case-insensitive name."""
    legacy_users = legacy_masters.where(is_kind("user"))
    target_users = target.master("user").where(is_effective_at(target.now))
    df = lookup_unique_match(
        shipment_headers,
        legacy_users,
        {"last_updated_by": "master_id"},
        {"user_name": "name"},
        "old",
    )
    output_cols = []
    for match_type, join_keys in {
        "exact": {"user_name": "name"},
        "caseless": {"upper(user_name)": "upper(name)"},
    }.items():
        df = lookup_unique_match(
            df,
            target_users,
            join_keys,
            {f"{match_type}_user_id": "master_id"},
            match_type,
        )
        outcome = first_matching_label(
            {UNKNOWN: F.isnull("user_name")}, classify_match_count(match_type)
        )
        output_cols += [outcome.alias(f"{match_type}_outcome"), f"{match_type}_user_id"]
    return df.select("shipment_header_id", "user_name", *output_cols)


def translate_organizations(
    shipment_lines: DataFrame, legacy_masters: DataFrame, target: Target
) -> DataFrame:
    """Per legacy shipment line and direction, the target operating unit and the organization within it."""
    df = shipment_lines.selectExpr(
        "shipment_line_id",
        "stack(2, 'from', from_organization_id, 'to', to_organization_id) AS (direction, old_id)",
    ).where("old_id IS NOT NULL")
    legacy_organizations = legacy_masters.where(is_kind("organization"))
    legacy_units = legacy_masters.where(is_kind("operating_unit"))
    target_units = target.master("operating_unit").where(is_effective_at(target.now))
    target_organizations = target.master("organization").where(
        is_on_or_before_end(target.now)
    )
    value_cols = {"old_code": "code", "unit_id": "parent_id"}
    df = lookup_unique_match(
        df, legacy_organizations, {"old_id": "master_id"}, value_cols, "old"
    )
    df = lookup_unique_match(
        df, legacy_units, {"unit_id": "master_id"}, {"unit_name": "name"}, "old_units"
    )
    df = lookup_unique_match(
        df,
        target_units,
        {"unit_name": "name"},
        {"org_id_r12": "master_id"},
        "new_units",
    )
    join_keys = {"org_id_r12": "org_id", "old_code": "code"}
    df = lookup_unique_match(
        df, target_organizations, join_keys, {"organization_id_r12": "master_id"}, "new"
    )
    outcome = first_matching_label(
        {
            UNKNOWN: F.expr("NOT old_units <=> 1"),
            "unit_missing": F.isnull("new_units"),
            "unit_ambiguous": F.expr("new_units > 1"),
        },
        otherwise=classify_match_count("new"),
    )
    return df.select(
        "shipment_line_id",
        "direction",
        outcome.alias("outcome"),
        "org_id_r12",
        "organization_id_r12",
    )
