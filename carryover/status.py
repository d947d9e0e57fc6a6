"""Processing statuses and stages for staged rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW = "new"
VALIDATED = "validated"
VALIDATION_ERROR = "validation error"
INTERFACED = "interfaced"
LOAD_ERROR = "load_error"
SUCCESS = "success"
IMPORT_ERROR = "import error"
REPROCESS = "RE-PROCESS"

PENDING = (NEW, VALIDATION_ERROR, IMPORT_ERROR)
PASSED = (VALIDATED, INTERFACED, SUCCESS)
LOADED = (INTERFACED, SUCCESS)
FAILED = (VALIDATION_ERROR, LOAD_ERROR, IMPORT_ERROR)
KNOWN = (NEW, *PASSED, *FAILED, REPROCESS)

EXTRACT_STAGE = "Extract"
VALIDATION_STAGE = "Validation"
INTERFACE_STAGE = "Interfaced"

STATUSES_BY_STAGE = {
    EXTRACT_STAGE: (NEW,),
    VALIDATION_STAGE: (VALIDATED, VALIDATION_ERROR),
    INTERFACE_STAGE: (INTERFACED, LOAD_ERROR, SUCCESS, IMPORT_ERROR),
}

# Allowed single-step transitions from each status. In addition, the import may reject a row
# in any status, and any row can be manually marked for re-extraction.
STATUS_TRANSITIONS = {
    NEW: (VALIDATED, VALIDATION_ERROR),
    VALIDATION_ERROR: (VALIDATED,),
    IMPORT_ERROR: (VALIDATED, VALIDATION_ERROR),
    VALIDATED: (VALIDATION_ERROR, INTERFACED, LOAD_ERROR),
    INTERFACED: (SUCCESS,),
}


def has_status(*statuses: str, column: str = "process_status") -> Column:
    """Match rows with any of the statuses, ignoring case to allow for manual edits. Null evaluates to false."""
    status_literals = ", ".join(f"'{status.upper()}'" for status in statuses)
    return F.expr(f"coalesce(upper({column}) IN ({status_literals}), false)")


def has_exact_status(status: str) -> Column:
    """Match rows with the status exactly as a job writes it (case-sensitive and null-safe)."""
    return F.col("process_status").eqNullSafe(status)


def has_import_status(*codes: str) -> Column:
    """Match interface rows with any of the given import status codes."""
    return has_status(*codes, column="processing_status_code")


def is_pending() -> Column:
    """Match rows eligible for validation. Rows with load errors are not retried and must be re-extracted."""
    return has_status(*PENDING)


def status_label(column: str = "process_status") -> Column:
    """Return the lowercase status label used in reports, or 'none' if the status is null."""
    return F.coalesce(F.lower(column), F.lit("none"))
