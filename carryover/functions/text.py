"""String functions for systems that treat empty strings and nulls as equivalent."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def concat_text(*parts: Column) -> Column:
    """Concatenate the parts, treating nulls as empty strings."""
    return F.concat_ws("", *parts)


def format_template(template: str) -> Column:
    """Render a template with ``{column}`` placeholders, treating nulls as empty strings."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(F.expr(f"CAST({column} AS STRING)"))
    return concat_text(*parts)


def like_prefix(text: Column, prefix: Column) -> Column:
    """Check that ``text`` starts with the LIKE pattern ``prefix`` (% and _ wildcards, no escape character).

    LIKE recompiles a non-constant pattern for every row, so it is only evaluated for prefixes that
    contain a wildcard.
    """
    pattern = F.concat(F.replace(prefix, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return text.startswith(prefix) | (
        (prefix.contains("%") | prefix.contains("_")) & F.like(text, pattern)
    )


def subfield(text: Column, position: int, separator: str = "-") -> Column:
    """Return the field at a 1-based position in a delimited string, or an empty string if out of range."""
    return F.split_part(text, F.lit(separator), F.lit(position))


def mask_digits(text: Column) -> Column:
    """Replace each digit sequence with a single # to normalize messages about different records."""
    return F.regexp_replace(text, "[0-9]+", "#")


def split_error_message(message: Column) -> Column:
    """Split a pipe-delimited error message into trimmed, non-empty messages."""
    return F.array_remove(
        F.transform(F.split(message, r"\|"), lambda part: F.trim(part)), ""
    )


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase alphabetic tokens of a string, in order of first occurrence."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))
