"""Write, read and compare small tables without Spark."""

import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from carryover.queries.sql import get_query_sql
from carryover.sources.schemas import (
    PO_LINE_KEY,
    PROGRESS_TABLES,
    SCHEMAS,
    SOURCE_TABLES,
)

INPUT_TABLES = (*SOURCE_TABLES, *PROGRESS_TABLES)

# Non-nullable and key columns of each table, which must not be corrupted.
_PROTECTED_COLUMNS = {
    "legacy_transactions": {
        "transaction_id",
        "transaction_type",
        "transaction_date",
        "creation_date",
    }
    | {"shipment_header_id", "shipment_line_id"},
    "legacy_shipment_headers": {
        "shipment_header_id",
        "last_update_date",
        "last_updated_by",
    },
    "legacy_shipment_lines": {"shipment_line_id", "shipment_header_id"},
    "legacy_masters": {"kind", "master_id", "start_date"},
    "converted_po_lines": {"conversion_id"},
    "target_masters": {"kind", "master_id"},
    "target_po_lines": {"po_distribution_id", "po_number", *PO_LINE_KEY},
    "target_receipts": {"transaction_id", "transaction_type", "transaction_date"},
    "import_errors": set(),
    "import_refusals": {"shipment_header_id"},
    "staged_headers": {"row_id", "shipment_header_id", "conversion_id"},
    "staged_lines": {
        "row_id",
        "shipment_header_id",
        "conversion_id",
        "shipment_line_id",
        "transaction_id",
    }
    | set(PO_LINE_KEY),
    "interface_rows": {"interface_id", "record_type", "creation_date"},
}
_TABLES_ALLOWING_DUPLICATES = (
    "legacy_transactions",
    "converted_po_lines",
    "target_masters",
    "import_errors",
    "import_refusals",
)
_SETUP_KINDS = ("operating_unit", "category_set", "value_map")


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(folder, tables):
    """Write every input table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for table in INPUT_TABLES:
        write_table(f"{folder}/{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_table(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_tables(folder):
    return {table: read_table(folder, table) for table in INPUT_TABLES}


def inject_dirty_data(tables, error_rate=0.015):
    """Return the tables with synthetic errors: null or empty values, values copied from other rows and duplicate rows."""
    rng = random.Random(7)

    def corrupt_row(table, row):
        row = dict(row)
        for column, value in row.items():
            if (
                column not in _PROTECTED_COLUMNS[table]
                and row.get("kind") not in _SETUP_KINDS
                and rng.random() < error_rate
            ):
                empty_value = "" if isinstance(value, str) else None
                row[column] = rng.choice(
                    [None, empty_value, rng.choice(tables[table])[column]]
                )
        return row

    result = {}
    for table, rows in tables.items():
        if table == "legacy_transactions":
            rows = {row["transaction_id"]: row for row in rows}.values()
        rows = [corrupt_row(table, row) for row in rows]
        duplicates = [
            row
            for row in rows
            if rng.random() < error_rate and row.get("kind") not in _SETUP_KINDS
        ]
        if table in _TABLES_ALLOWING_DUPLICATES:
            rows += duplicates
        elif table.startswith("staged"):
            rows += [{**row, "row_id": -row["row_id"] - 1} for row in duplicates]
        rng.shuffle(rows)
        result[table] = rows
    return result


def collect_rows(df):
    return df.toArrow().to_pylist()


def to_multiset(rows, *columns):
    """Convert a DataFrame or list of rows to a multiset of tuples over ``columns`` (all columns by default)."""
    rows = rows if isinstance(rows, list) else collect_rows(rows)
    values = ([row[column] for column in columns or row] for row in rows)
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in values
    )


def run_sql(tables, sql):
    """Run a DuckDB query against a table folder or workspace and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            files = [
                f"{path}/*.parquet" if Path(path).is_dir() else path
                for path in tables.paths(table)
            ]
            if files:
                conn.read_parquet(files, hive_partitioning=False).create_view(table)
            else:
                conn.register(table, to_arrow_schema(SCHEMAS[table]).empty_table())
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_sql(tables, query):
    """Run a query's reference SQL in DuckDB and return the rows."""
    return run_sql(tables, get_query_sql(query))


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def inject_crash(monkeypatch, target_class, method_name, predicate):
    """Patch a method to raise ``SimulatedCrash`` once, on the first call whose positional args satisfy ``predicate``."""
    original = getattr(target_class, method_name)
    crashed = []

    def crash_once(self, *args, **kwargs):
        if not crashed and predicate(*args):
            crashed.append(True)
            raise SimulatedCrash()
        return original(self, *args, **kwargs)

    monkeypatch.setattr(target_class, method_name, crash_once)
