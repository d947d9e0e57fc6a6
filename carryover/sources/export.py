"""Read and write CSV exports of legacy transactions, for when the legacy database is not directly accessible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carryover.functions.dates import year_month
from carryover.functions.labels import first_matching_label
from carryover.operators.groups import top_n_per_key
from carryover.operators.lineage import materialize
from carryover.session import run_concurrently
from carryover.sources.schemas import ATTRIBUTE_BYTES, SCHEMAS, transaction_attributes
from carryover.sources.workspace import Workspace

LANDED = "landed"

# Only quotes are escaped (by doubling), so backslashes, whitespace and line breaks are preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SCHEMA = SCHEMAS["legacy_transactions"]
_NON_STRING_TYPES = {
    field.name: field.dataType for field in _SCHEMA if field.dataType != StringType()
}
_REQUIRED_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "creation_date",
    "shipment_header_id",
    "shipment_line_id",
)


def write_export(df: DataFrame, folder: str, records_per_file: int = 500_000) -> None:
    """Write a DataFrame to a new directory in the CSV format that ``land_export`` reads.

    Multiline CSV files are not splittable, so each file must be small enough for a single task.
    """
    string_df = df.selectExpr(
        *[f"CAST({name} AS STRING) AS {name}" for name in df.columns]
    )
    string_df.write.options(
        **_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=records_per_file
    ).csv(folder)


def _classify_record() -> Column:
    malformed = [
        "raw.unparsed_record IS NOT NULL",
        *[f"{name} IS NULL" for name in _REQUIRED_COLUMNS],
    ]
    malformed += [
        f"{name} IS NULL AND raw.{name} IS NOT NULL"
        for name in _NON_STRING_TYPES
        if name != "quantity"
    ]
    oversized = [
        f"octet_length({name}) > {ATTRIBUTE_BYTES}" for name in transaction_attributes()
    ]
    checks = {
        "malformed": malformed,
        "bad_quantity": ["quantity IS NULL"],
        "too_wide": oversized,
    }
    return first_matching_label(
        {name: F.expr(" OR ".join(predicates)) for name, predicates in checks.items()},
        otherwise=LANDED,
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export, cast it to the declared schema, and add a validation ``outcome`` to each record.

    Unparseable values become null. Invalid records also retain their original fields in the ``raw`` struct.
    The job fails if a file's header does not match the schema.
    """
    read_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "columnNameOfCorruptRecord": "unparsed_record",
    }
    raw_schema = ", ".join(
        f"{name} string" for name in [*_SCHEMA.names, "unparsed_record"]
    )
    raw_df = (
        spark.read.options(**_CSV_OPTIONS, **read_options)
        .schema(raw_schema)
        .csv(folder)
    )
    casts = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in _NON_STRING_TYPES.items()
    }
    classified = (
        raw_df.withColumns({"raw": F.struct("*"), **casts})
        .drop("unparsed_record")
        .withColumn("outcome", _classify_record())
    )
    return classified.withColumn(
        "raw", F.when(F.col("outcome") != LANDED, F.col("raw"))
    )


def land_export(workspace: Workspace, folder: str) -> DataFrame:
    """Deduplicate and append an export's valid transactions, partitioned by month, and quarantine invalid records.

    Records already in the workspace are skipped. Subsequent jobs in the workspace read the landed transactions
    instead of the source table. Returns all records from ``read_export``.
    """
    records = materialize(read_export(workspace.spark, folder))
    is_valid = F.col("outcome") == LANDED
    key = "transaction_id"
    month_partition = year_month("transaction_date").alias("transaction_month")
    deduplicated = top_n_per_key(
        records.where(is_valid).drop("raw"), [key], ["creation_date"], 1, "copy"
    )
    new_transactions = deduplicated.join(
        workspace.read("landed_transactions"), key, "left_anti"
    )
    invalid_records = records.where(~is_valid).selectExpr("raw.*", "outcome AS reason")
    new_invalid_records = invalid_records.subtract(
        workspace.read("quarantined_records")
    )
    with workspace.transaction():
        run_concurrently(
            workspace.spark,
            lambda: workspace.append(
                "landed_transactions", new_transactions, month_partition
            ),
            lambda: workspace.append("quarantined_records", new_invalid_records),
        )
        workspace.keep("legacy_transactions", workspace.paths("landed_transactions"))
    return records
