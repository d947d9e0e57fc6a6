"""Lookup joins that accept only unique matches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.operators.groups import aggregate_per_key

FOUND = "found"
MISSING = "missing"
AMBIGUOUS = "ambiguous"
SKIPPED = "skipped"


def lookup_unique_match(
    df: DataFrame,
    candidates: DataFrame,
    join_keys: Mapping[str, str],
    value_cols: Mapping[str, str],
    match_count_col: str,
    identity_col: str | None = None,
) -> DataFrame:
    """Enrich each row with values from its unique matching candidate, without dropping or duplicating rows.

    ``join_keys`` maps SQL expressions on ``df`` to SQL expressions on ``candidates``; nulls never match.
    ``value_cols`` maps each output column to a candidate column; outputs are null unless exactly one candidate
    matches. ``match_count_col`` holds the number of matches, or null if there are none. The candidates' join
    keys are also included, as underscore-prefixed columns. If a candidate spans several rows, ``identity_col``
    names the column that identifies it, and the match count is capped at two.

    Candidates are aggregated to one row per key before the join. Spark broadcasts them if their runtime size
    allows it, and otherwise uses a shuffle join with skew handling.
    """
    key_aliases = [f"_{match_count_col}_key{i}" for i in range(len(join_keys))]
    keyed_candidates = candidates.selectExpr(
        *[f"{key} AS {alias}" for key, alias in zip(join_keys.values(), key_aliases)],
        *dict.fromkeys(value_cols.values()),
    )
    count_expr = (
        f"if(min({identity_col}) = max({identity_col}), 1, 2)"
        if identity_col
        else "count(*)"
    )
    value_exprs = [
        f"CASE WHEN {count_expr} = 1 THEN max({source}) END AS {alias}"
        for alias, source in value_cols.items()
    ]
    lookup_df = aggregate_per_key(
        keyed_candidates,
        key_aliases,
        F.expr(f"{count_expr} AS {match_count_col}"),
        *map(F.expr, value_exprs),
    )
    join_condition = " AND ".join(
        f"({key}) = {alias}" for key, alias in zip(join_keys, key_aliases)
    )
    return df.join(lookup_df, F.expr(join_condition), "left")


def classify_match_count(match_count_col: str) -> Column:
    """Classify the match count from ``lookup_unique_match`` as 'found', 'missing' or 'ambiguous'."""
    return F.expr(
        f"CASE WHEN {match_count_col} = 1 THEN '{FOUND}' WHEN {match_count_col} > 1 THEN '{AMBIGUOUS}' ELSE '{MISSING}' END"
    )
