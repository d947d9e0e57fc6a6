"""Read a folder of Parquet tables with their declared schemas, in batch or streaming mode."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from carryover.operators.frames import create_empty_df
from carryover.session import enable_skew_join
from carryover.sources.files import HadoopFileSystem
from carryover.sources.schemas import SCHEMAS

# These columns are never null and only compared with literals. Skip normalizing them to preserve predicate pushdown.
_CODE_COLUMNS = (
    "transaction_type",
    "kind",
    "record_type",
    "cancel_flag",
    "authorization_status",
    "enabled_flag",
)
_CODE_COLUMNS_BY_TABLE = {"converted_po_lines": (*_CODE_COLUMNS, "process_status")}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table's files or has a different type."""


def empty_strings_to_null(df: DataFrame, table: str | None = None) -> DataFrame:
    """Normalize empty strings to null, since the source systems treat the two as equivalent."""
    return df.selectExpr(
        *[
            (
                f"CASE WHEN {field.name} <> '' THEN {field.name} END AS {field.name}"
                if field.dataType == StringType()
                and field.name not in _CODE_COLUMNS_BY_TABLE.get(table, _CODE_COLUMNS)
                else field.name
            )
            for field in df.schema
        ]
    )


class Tables:
    """Reader for a folder in which each table is a Parquet file or folder named ``<table>.parquet``.

    With ``strict``, each table's schema is validated before its first read. All jobs use strict mode.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False) -> None:
        enable_skew_join(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._strict = strict
        self._verified: set[str] = set()

    def paths(self, table: str) -> list[str]:
        """Return the file or folder paths that make up a table."""
        return [f"{self.folder}/{table}.parquet"]

    def read(self, table: str) -> DataFrame:
        """Read a table, normalizing empty strings to null."""
        return empty_strings_to_null(self.read_as_stored(table), table)

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table without normalizing strings. Cheaper than ``read`` and suitable for pass-through rows."""
        return self._scan(table, self.paths(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and newly added files. Strict mode validates only the existing files."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        (path,) = self.paths(table)
        if self._strict and HadoopFileSystem(self.spark, path).holds_data(path):
            self.verify(table)
        # The file source requires a plain path to be a folder, so use a glob to support single files too.
        return empty_strings_to_null(reader.parquet(re.sub(r"(.)$", r"[\1]", path)))

    def verify(self, table: str, paths: Sequence[str] | None = None) -> None:
        """Validate the files against the declared schema, since Spark would fill missing columns with nulls."""
        for path in self.paths(table) if paths is None else paths:
            actual_types = dict(self.spark.read.parquet(path).dtypes)
            mismatches = [
                f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
                for field in SCHEMAS[table]
                if actual_types.get(field.name) != field.dataType.simpleString()
            ]
            if mismatches:
                raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
            self._verified.add(path)

    def _scan(self, table: str, paths: Sequence[str]) -> DataFrame:
        if self._strict:
            # Paths without a .parquet suffix were written by a workspace and already match the declared schema.
            self.verify(
                table,
                [
                    path
                    for path in paths
                    if path.endswith(".parquet") and path not in self._verified
                ],
            )
        schema = SCHEMAS[table]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )
