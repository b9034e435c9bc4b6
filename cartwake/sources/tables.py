"""Parquet input readers and schema validation that fails fast on bad input."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwake.schemas import INPUT_SCHEMAS
from cartwake.sources.filesystem import exists


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def validate_input(
    df: DataFrame | None, name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select the declared columns of input `name`. Raises on a missing input, missing required column or wrong type."""
    if df is None:
        raise InputError(f"the input {name} is missing")
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_fields = [
        field
        for field in INPUT_SCHEMAS[name]
        if field.name in actual_types or field.name not in optional
    ]
    mismatches = [
        field.simpleString()
        for field in expected_fields
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise InputError(f"the input {name} lacks {', '.join(mismatches)}")
    column_names = [field.name for field in expected_fields]
    return df if column_names == list(actual_types) else df.select(*column_names)


def table_path(folder: str, name: str) -> str:
    """Return the path of input `name` under `folder`. It may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input with its declared schema. No files are opened up front, so missing columns are read as null."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def read_with_inferred_schema(
    spark: SparkSession, folder: str, name: str
) -> DataFrame | None:
    """Read an input with the schema inferred from its files, for `validate_input`. Return None if it is missing."""
    path = table_path(folder, name)
    return spark.read.parquet(path) if exists(spark, path) else None
