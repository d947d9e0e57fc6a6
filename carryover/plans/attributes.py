"""Map free-text attribute slots from the legacy system to the target, which uses them differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.text import empty_to_null, concat_text, subfield

_COPIED_HEADER_SLOTS = (2, 4, 5, 6, 7, 8)

# Maps target slot to legacy slot for transaction attributes whose values are copied unchanged.
_MOVED_LINE_SLOTS = {4: 3, 8: 8, 10: 6, 13: 11, 14: 4}
_CLEARED_LINE_SLOTS = (3, 7)


def derive_header_attributes(headers: DataFrame) -> DataFrame:
    """Derive the target header attributes: slot 1 is the line of business, 3 the store, 9 the PO number."""

    def legacy_attr(slot: int) -> Column:
        return F.col(f"attribute{slot}_11i")

    target_attrs = {slot: legacy_attr(slot) for slot in _COPIED_HEADER_SLOTS}
    target_attrs[1] = F.when(
        F.upper(legacy_attr(1)) == "CUSTOM DECORATING", "PIC"
    ).otherwise("RMS")
    target_attrs[3] = concat_text(F.lit("0"), legacy_attr(3))
    renumbered_po = F.when(
        F.trim(subfield(legacy_attr(9), 2)) == "CMD",
        F.concat(subfield(legacy_attr(9), 1), F.lit("-PIC")),
    )
    target_attrs[9] = F.coalesce(
        renumbered_po, empty_to_null(legacy_attr(9)), "attribute9_r12"
    )
    return headers.withColumns(
        {f"attribute{slot}_r12": value for slot, value in target_attrs.items()}
    )


def derive_line_attributes(lines: DataFrame) -> DataFrame:
    """Derive the target line attributes. Slots populated from the PO line during extraction are preserved."""

    def legacy_attr(slot: int) -> Column:
        return F.col(f"attribute{slot}_11i_txn")

    target_attrs = {
        slot: legacy_attr(legacy_slot)
        for slot, legacy_slot in _MOVED_LINE_SLOTS.items()
    }
    target_attrs.update(dict.fromkeys(_CLEARED_LINE_SLOTS, F.lit(None).cast("string")))
    target_attrs[11] = F.nullif(legacy_attr(5), F.lit("R"))
    return lines.withColumns(
        {f"attribute{slot}_r12_txn": value for slot, value in target_attrs.items()}
    )
