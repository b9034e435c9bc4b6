"""Helpers for running this package's Python code in Spark tasks on bounded-size batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.runtime import new_scratch_path
from cartwake.sources.filesystem import write_bytes

SLICE_SIZE = 2 * 1024 * 1024

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on every executor, including those that start later.

    This is a no-op if the package was loaded from an archive, since it was then submitted with the application.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = write_bytes(
        spark,
        f"{new_scratch_path(spark, 'code')}/{_PACKAGE_DIR.name}.zip",
        zip_buffer.getvalue(),
    )
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def parse_arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to the Arrow schema used for task output."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, each of about `slice_size` bytes or elements.

    Individual values are never split.
    """
    if len(values):
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_func(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // slice_size)) + 1
        for start, end in pairwise([0, *split_indices.tolist(), len(values)]):
            yield values[start:end]


def iter_row_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int = 256
) -> Iterator[list[dict]]:
    """Yield rows as dicts, `batch_size` at a time, to avoid copying a large Arrow batch all at once."""
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            yield batch.slice(start, batch_size).to_pylist()


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Wrap a function over a string or list array as an Arrow UDF that processes one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_size))

    ship_package(spark)
    return F.arrow_udf(apply, result_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list[tuple]]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield lists of row tuples matching `schema_ddl`."""
    schema = parse_arrow_schema(schema_ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in func(batches):
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [list(column) for column in zip(*rows)], schema=schema
                )

    ship_package(df.sparkSession)
    return df.mapInArrow(apply, schema_ddl)
