"""Conform DataFrames to a schema, union them, and build small ones from driver-side values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema`` exactly, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}
    return df.selectExpr(
        *[
            (
                field.name
                if source_types.get(field.name) == field.dataType
                else f"CAST({field.name if field.name in source_types else 'NULL'} "
                f"AS {field.dataType.simpleString()}) AS {field.name}"
            )
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def literal_array(rows: Iterable[Mapping[str, Any]], schema_ddl: str) -> Column:
    """Build a literal array of structs with the fields in ``schema_ddl``."""
    return F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema_ddl}>>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as audit counts, without needing a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(rows, schema_ddl))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_all``, but prepend a column that identifies each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
