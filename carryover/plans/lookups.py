"""Lookup rules that map legacy names and codes on staged rows to target ids.

Each rule populates its target columns and adds an outcome column and an error column. Null inputs are not
errors; only non-null values that cannot be resolved are. Operators search staging for the error messages,
so their wording and spacing must not change.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import is_effective_at, is_before_end
from carryover.functions.labels import first_matching_label
from carryover.functions.text import format_template
from carryover.operators.groups import hint_sort_merge
from carryover.operators.lineage import materialize
from carryover.operators.lookup import (
    AMBIGUOUS,
    FOUND,
    MISSING,
    SKIPPED,
    lookup_unique_match,
    classify_match_count,
)
from carryover.plans.target import Target
from carryover.sources.schemas import PO_LINE_KEY

MAPPED = "mapped"
EMPLOYEE_TYPE = 6


@dataclass(frozen=True)
class ValidationRule(ABC):
    """Base class for rules that validate staged rows against the target.

    ``inputs`` are the staged columns to look up, and ``error`` is a message template filled from the row's columns.
    """

    name: str
    error: str
    inputs: tuple[str, ...]

    @property
    def outcome_column(self) -> str:
        """Name of the rule's outcome column."""
        return f"{self.name}_outcome"

    @property
    def error_column(self) -> str:
        """Name of the error message column, which is null unless the row fails this rule."""
        return f"{self.name}_error"

    @property
    @abstractmethod
    def fills(self) -> tuple[str, ...]:
        """Names of the staged columns that the rule populates."""

    @abstractmethod
    def join(self, df: DataFrame, target: Target) -> DataFrame:
        """Join the target's lookup data without dropping or duplicating rows."""

    @abstractmethod
    def results(self) -> dict[str, Column]:
        """Return expressions over the joined rows for the populated columns, outcome and error message."""


@dataclass(frozen=True)
class LookupRule(ValidationRule):
    """A rule that requires exactly one match. If any input is null, it is skipped and existing values are kept."""

    candidates: Callable[[Target], DataFrame]
    keys: Mapping[str, str]
    values: Mapping[str, str]
    identity: str | None = None

    @property
    def fills(self) -> tuple[str, ...]:
        return tuple(self.values)

    def join(self, df: DataFrame, target: Target) -> DataFrame:
        value_columns = {
            f"_fresh_{name}": source for name, source in self.values.items()
        }
        return lookup_unique_match(
            df,
            self.candidates(target),
            self.keys,
            value_columns,
            f"_{self.name}",
            self.identity,
        )

    def results(self) -> dict[str, Column]:
        skip_expr = " OR ".join(f"{name} IS NULL" for name in self.inputs)
        count_column = f"_{self.name}"
        return {
            **{
                name: F.expr(f"if({skip_expr}, {name}, _fresh_{name})")
                for name in self.values
            },
            self.outcome_column: F.when(F.expr(skip_expr), SKIPPED).otherwise(
                classify_match_count(count_column)
            ),
            self.error_column: F.when(
                F.expr(f"NOT ({skip_expr} OR {count_column} <=> 1)"),
                format_template(self.error),
            ),
        }


class PaymentTermsRule(ValidationRule):
    """Look up payment terms by trimmed name, falling back to the value map. Always overwrites the existing id."""

    fills = ("payment_terms_id_r12",)

    def join(self, df: DataFrame, target: Target) -> DataFrame:
        terms_df = target.master("terms").where("flag IN ('Y', 'y')")
        value_map_df = target.master("value_map").where(
            (F.col("name") == "PAY_TERM") & is_before_end(target.now)
        )
        df = lookup_unique_match(
            df,
            terms_df,
            {"trim(payment_terms)": "name"},
            {"_direct_id": "master_id"},
            "_direct",
        )
        df = lookup_unique_match(
            df,
            value_map_df,
            {"payment_terms": "code"},
            {"_new_name": "code2"},
            "_entries",
        )
        return lookup_unique_match(
            df, terms_df, {"_new_name": "name"}, {"_mapped_id": "master_id"}, "_mapped"
        )

    def results(self) -> dict[str, Column]:
        outcome = first_matching_label(
            {
                SKIPPED: F.isnull("payment_terms"),
                FOUND: F.expr("_direct = 1"),
                MAPPED: F.expr("_mapped = 1"),
                AMBIGUOUS: F.expr("greatest(_direct, _entries, _mapped) > 1"),
            },
            otherwise=MISSING,
        )
        return {
            "payment_terms_id_r12": F.coalesce("_direct_id", "_mapped_id"),
            self.outcome_column: outcome,
            self.error_column: F.when(
                outcome.isin(MISSING, AMBIGUOUS), format_template(self.error)
            ),
        }


class AlreadyLoadedRule(ValidationRule):
    """Reject lines whose receipt already exists in the target. Runs after the PO lookups, as it needs their ids."""

    fills = ()

    def join(self, df: DataFrame, target: Target) -> DataFrame:
        receipts_df = target.receipts.select(
            *PO_LINE_KEY,
            "po_distribution_id",
            "interface_source_line_id",
            "transaction_id",
        )
        # The join key includes the shipment line and cannot be skewed, so the join can reuse the aggregation's shuffle.
        loaded_df = (
            receipts_df.toDF(*self.inputs, "transaction_id")
            .groupBy(*self.inputs)
            .agg(
                F.expr("count(*) AS existing_rows"),
                F.expr("min(transaction_id) AS first_transaction_id"),
            )
        )
        return df.join(hint_sort_merge(loaded_df), list(self.inputs), "left")

    def results(self) -> dict[str, Column]:
        receipt_exists = F.isnotnull("existing_rows")
        return {
            "existing_rows": F.zeroifnull("existing_rows"),
            self.outcome_column: F.when(receipt_exists, FOUND).otherwise(MISSING),
            self.error_column: F.when(receipt_exists, self.error),
        }


def _get_enabled_vendors(target: Target) -> DataFrame:
    return target.master("vendor").where(
        (F.col("flag") == "Y") & is_effective_at(target.now)
    )


def _get_active_sites(target: Target) -> DataFrame:
    return target.master("vendor_site").where(
        (F.col("org_id") == target.id("org_id")) & is_before_end(target.now)
    )


def _get_active_locations(target: Target) -> DataFrame:
    return target.master("location").where(is_before_end(target.now))


def _get_current_employees(target: Target) -> DataFrame:
    """Return current employees. Unlike other master records, both start and end dates must be non-null."""
    is_employed = target.now.between(F.col("start_date"), F.col("end_date"))
    return target.master("person").where(
        (F.col("person_type") == EMPLOYEE_TYPE) & is_employed
    )


def _get_allowed_categories(target: Target) -> DataFrame:
    """Return one row per link from an enabled category to the run's category set; duplicate links are ambiguous.

    Materialized because Spark estimates a join's size as the product of its inputs and would shuffle all lines.
    """
    sets_df = target.master("category_set").where(
        F.col("name") == target.settings.category_set
    )
    links_df = target.master("category_link").selectExpr(
        "master_id", "parent_id AS set_id"
    )
    categories_df = (
        target.master("category").where("flag = 'Y'").select("master_id", "code")
    )
    return materialize(
        categories_df.join(links_df, "master_id").join(
            sets_df.selectExpr("master_id AS set_id"), "set_id"
        )
    )


def _get_active_uoms(target: Target) -> DataFrame:
    return target.master("uom").where(is_before_end(target.now))


def _get_reasons(target: Target) -> DataFrame:
    return target.master("reason")


def _get_approved_orders(target: Target) -> DataFrame:
    is_approved = F.expr("authorization_status = 'APPROVED' AND enabled_flag = 'Y'")
    is_active = is_effective_at(target.now, "start_date_active", "end_date_active")
    return hint_sort_merge(target.po_lines.where(is_approved & is_active))


def _get_org_distributions(target: Target) -> DataFrame:
    return hint_sort_merge(
        target.po_lines.where(F.col("distribution_org_id") == target.id("org_id"))
    )


def _build_location_lookup(
    name: str, code_column: str, id_column: str, label: str
) -> LookupRule:
    """Build a location lookup rule. Target codes have an extra leading zero, except for ``CORPORATE``."""
    return LookupRule(
        name=name,
        error=f" |{label} code {{{code_column}}} is not set up",
        inputs=(code_column,),
        candidates=_get_active_locations,
        keys={
            f"if(upper({code_column}) = 'CORPORATE', {code_column}, concat('0', {code_column}))": "code"
        },
        values={id_column: "master_id"},
    )


VENDOR = LookupRule(
    name="vendor",
    error=" |Vendor with name {vendor_name} and number {vendor_num} is not set up",
    inputs=("vendor_num", "vendor_name"),
    candidates=_get_enabled_vendors,
    keys={"vendor_num": "code"},
    values={"vendor_id_r12": "master_id"},
)
VENDOR_SITE = LookupRule(
    name="vendor_site",
    error=" |Vendor with site code {vendor_site_code} for vendor {vendor_name} is not set up",
    inputs=("vendor_id_r12", "vendor_site_code"),
    candidates=_get_active_sites,
    keys={"vendor_id_r12": "parent_id", "upper(vendor_site_code)": "upper(code)"},
    values={"vendor_site_id_r12": "master_id"},
)
SHIP_TO = _build_location_lookup(
    "ship_to", "ship_to_location_code", "ship_to_location_id_r12", "ship to location"
)
LOCATION = _build_location_lookup(
    "location", "location_code", "location_id_r12", "Location"
)
DELIVER_TO = _build_location_lookup(
    "deliver_to", "deliverto", "deliver_to_location_id_r12", "deliver to location"
)
EMPLOYEE = LookupRule(
    name="employee",
    error=" |Employee with number {employee_number} and name {employee_name} is not converted to r12",
    inputs=("employee_number", "employee_name"),
    candidates=_get_current_employees,
    keys={"upper(employee_name)": "upper(name)"},
    values={"employee_id_r12": "master_id"},
)
PAYMENT_TERMS = PaymentTermsRule(
    name="payment_terms",
    error=" |Payment terms{payment_terms} not valid ",
    inputs=("payment_terms",),
)
CATEGORY = LookupRule(
    name="category",
    error=" |Category {category} is not set up",
    inputs=("category",),
    candidates=_get_allowed_categories,
    keys={"upper(category)": "upper(code)"},
    values={"category_id_r12": "master_id"},
)
UOM = LookupRule(
    name="uom",
    error=" |UOM code{uom} is not converted to r12",
    inputs=("uom",),
    candidates=_get_active_uoms,
    keys={"uom": "code"},
    values={"uom_r12": "code"},
)
REASON = LookupRule(
    name="reason",
    error=" |reason with name {reason_name} is not converted to r12",
    inputs=("reason_name",),
    candidates=_get_reasons,
    keys={"upper(reason_name)": "upper(name)"},
    values={"reason_id_r12": "master_id"},
)
PO_HEADER = LookupRule(
    name="po_header",
    error=" |po number {po_number} is not converted to r12",
    inputs=("po_number",),
    candidates=_get_approved_orders,
    keys={"po_number": "po_number"},
    values={"po_header_id_r12": "po_header_id"},
    identity="po_header_id",
)
PO_LINE = LookupRule(
    name="po_line",
    error=(
        " |PO with line number {po_line_num} shipment number{shipment_num}"
        "distribution num {po_distribution_num} and header id {po_header_id} is not converted to r12"
    ),
    inputs=("po_header_id_r12", "po_line_num", "shipment_num", "po_distribution_num"),
    candidates=_get_org_distributions,
    keys={
        "po_header_id_r12": "po_header_id",
        "po_line_num": "line_num",
        "shipment_num": "shipment_num",
        "po_distribution_num": "distribution_num",
    },
    values={
        "po_line_id_r12": "po_line_id",
        "po_line_location_id_r12": "po_line_location_id",
        "po_distribution_id_r12": "po_distribution_id",
    },
)
ALREADY_LOADED = AlreadyLoadedRule(
    name="already_loaded",
    error=" |Receipt already created for this record",
    inputs=(*PO_HEADER.fills, *PO_LINE.fills, "shipment_line_id"),
)

# Rule order determines the order of errors in the combined error message.
HEADER_RULES = (VENDOR, VENDOR_SITE, SHIP_TO, EMPLOYEE, PAYMENT_TERMS)
LINE_RULES = (
    VENDOR,
    VENDOR_SITE,
    CATEGORY,
    LOCATION,
    DELIVER_TO,
    EMPLOYEE,
    PO_HEADER,
    PO_LINE,
    REASON,
    UOM,
    ALREADY_LOADED,
)

# These line rules look up transactional data that grows with order volume, so each requires a shuffle.
ORDER_RULES = (PO_HEADER, PO_LINE, ALREADY_LOADED)


def get_candidates_by_partition(
    lines_df: DataFrame, partition_column: str, target: Target
) -> tuple[DataFrame, DataFrame]:
    """Return the target PO lines and receipts that the line rules can match, once per ``partition_column`` value.

    Includes all rows of any order that a line references by PO number or by an existing id.
    """
    po_numbers_df = lines_df.select(partition_column, "po_number").distinct()
    matched_df = target.po_lines.join(
        hint_sort_merge(po_numbers_df), "po_number"
    ).select(partition_column, "po_header_id")
    order_ids_df = matched_df.union(
        lines_df.select(partition_column, "po_header_id_r12")
    ).distinct()
    source_ids_df = lines_df.selectExpr(
        partition_column, "shipment_line_id AS interface_source_line_id"
    ).distinct()
    return (
        target.po_lines.join(hint_sort_merge(order_ids_df), "po_header_id"),
        target.receipts.join(
            hint_sort_merge(source_ids_df), "interface_source_line_id"
        ),
    )


def apply_rules(df: DataFrame, target: Target, *rules: ValidationRule) -> DataFrame:
    """Apply rules in order, so that later rules can use the ids resolved by earlier ones.

    Projections are deferred until a rule needs their results, as each one adds query planning time.
    """
    pending_columns: dict[str, Column] = {}
    for rule in rules:
        if pending_columns.keys() & set(rule.inputs):
            df = df.withColumns(pending_columns)
            pending_columns = {}
        df = rule.join(df, target)
        pending_columns |= rule.results()
    return df.withColumns(pending_columns)
