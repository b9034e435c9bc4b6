"""Helpers for building small DataFrames and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. `schema` is an input name, a DDL string or a StructType."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order that ignores small floating-point differences."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [f"{v:.7g}" if isinstance(v, float) else repr(v) for v in row],
    )


def collect_sorted_rows(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df, connection, query):
    """Assert that the DataFrame has the same column names, types and rows as the SQL query's result."""
    relation = connection.sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, expected_types))
    actual = collect_sorted_rows(df)
    expected = sort_rows(relation.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ConcurrentCaseRunner(ThreadPoolExecutor):
    """Runs the cases of a parametrized test in a thread pool, since planning dominates query time on small tables.

    The cases must not modify the session settings.
    """

    def __init__(self):
        super().__init__(max_workers=4)
        self._cases = {}

    def run(self, request, check):
        """Submit `check` for every selected case of the test, then wait for the current case and raise if it failed."""
        for case in request.session.items:
            if case.function is request.function and case not in self._cases:
                self._cases[case] = self.submit(check, **case.callspec.params)
        self._cases[request.node].result()

    def __exit__(self, *exc_info):
        self.shutdown(cancel_futures=True)
