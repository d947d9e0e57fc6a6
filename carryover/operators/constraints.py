"""Validate destination constraints before writing, so an invalid row is rejected without failing its batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from carryover.functions.text import empty_to_null


@dataclass(frozen=True)
class Constraint:
    """A SQL predicate that matches rows to reject, and the error message to report."""

    broken_if: str
    message: str


def require_not_null(column: str) -> Constraint:
    """Require the column to be non-null."""
    return Constraint(f"{column} IS NULL", f"{column} is missing")


def require_max_bytes(column: str, limit: int) -> Constraint:
    """Require the column to be at most ``limit`` UTF-8 bytes long."""
    return Constraint(
        f"octet_length({column}) > {limit}", f"{column} is longer than {limit} bytes"
    )


def violation_messages(constraints: Sequence[Constraint]) -> Column:
    """Return the concatenated messages of all constraints a row violates, or null if it is valid."""
    messages = [
        F.when(F.expr(constraint.broken_if), constraint.message)
        for constraint in constraints
    ]
    return empty_to_null(F.concat_ws("; ", *messages))
