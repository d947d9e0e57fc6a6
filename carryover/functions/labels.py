"""Derive labels from an ordered mapping of labels to conditions."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[Any, Column], otherwise: Any = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    (label, condition), *remaining = conditions.items()
    result = F.when(condition, label)
    for label, condition in remaining:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in mapping order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )
