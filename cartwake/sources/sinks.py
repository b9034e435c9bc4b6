"""Parquet and CSV sinks for job output."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cartwake.runtime import run_concurrently
from cartwake.sources.files import CSV_OPTIONS
from cartwake.sources.filesystem import exists, make_folder
from cartwake.sources.tables import empty_table


def _date_partitioned_writer(
    df: DataFrame, date_column: str, in_date_order: bool = False
) -> DataFrameWriter:
    """Return a writer partitioned by `date_column`.

    Data already in date order is written without a shuffle. Otherwise it is rebalanced by date first, which avoids
    one small file per task and date while still splitting a large date across many tasks.
    """
    return (
        df if in_date_order else df.hint("rebalance", date_column)
    ).write.partitionBy(date_column)


@dataclass(frozen=True)
class OutputFolder:
    """A directory of named output tables. Overwriting one table leaves the rest of the directory untouched."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def claim(self, name: str) -> str:
        """Mark a table's path as owned by these jobs and return it. Raises if it exists without an ownership marker."""
        marker_path = f"{self.root}/_claimed/{name}"
        if not exists(self.spark, marker_path):
            if exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} was not written by these jobs and will not be replaced"
                )
            make_folder(self.spark, marker_path)
        return self.path(name)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table from this directory, with columns in schema order."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads the written files."""
        df.write.parquet(self.claim(name), mode="overwrite")
        return self.read(name, df.schema)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Call `write` concurrently for several independent tables."""
        written_dfs = run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written_dfs))

    def write_by_date(
        self, name: str, df: DataFrame, date_column: str, in_date_order: bool = False
    ) -> DataFrame:
        """Overwrite an entire date-partitioned table and return a DataFrame that reads the written files."""
        writer = _date_partitioned_writer(df, date_column, in_date_order).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.claim(name), mode="overwrite")
        return self.read(name, df.schema)

    def replace_dates(
        self, name: str, df: DataFrame, date_column: str, in_date_order: bool = False
    ) -> None:
        """Overwrite only the date partitions present in `df`."""
        writer = _date_partitioned_writer(df, date_column, in_date_order).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.claim(name), mode="overwrite")

    def empty_dates(
        self, name: str, schema: StructType, date_column: str, days: Iterable[date]
    ) -> None:
        """Truncate the given date partitions. `replace_dates` cannot, as dynamic overwrite skips dates with no rows."""
        for day in days:
            empty_df = empty_table(self.spark, schema).drop(date_column)
            empty_df.write.parquet(
                f"{self.claim(name)}/{date_column}={day}", mode="overwrite"
            )

    def write_csv(self, name: str, df: DataFrame, header: bool = True) -> str:
        """Write CSV files and return their directory. Sort order is preserved when the files are read in name order."""
        df.write.options(**CSV_OPTIONS).csv(
            self.claim(name), mode="overwrite", header=header
        )
        return self.path(name)
