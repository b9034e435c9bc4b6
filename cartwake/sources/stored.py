"""Crash-safe Parquet tables that persist job state between runs.

Files are never overwritten or deleted. Each write goes to a new directory and becomes visible once Spark writes its
`_SUCCESS` marker. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from cartwake.operators.ranking import first_per_key
from cartwake.operators.versions import is_in_epoch_days
from cartwake.schemas import build_schema
from cartwake.sources.filesystem import exists, find, read_bytes, rename, write_bytes
from cartwake.sources.tables import empty_table

_FULL_SNAPSHOT = "full"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class JsonStateStore:
    """Persists a small JSON value between runs. Each version is written atomically as a numbered file."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:09d}.json"

    def _versions(self) -> int:
        """Count the versions by exponential search, since listing the directory gets slower as they accumulate."""

        def is_missing(version: int) -> bool:
            return not exists(self._spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=is_missing
        )

    def get(self, default: Any = None) -> Any:
        """Return the latest value, or `default` if none has been written."""
        version_count = self._versions()
        return (
            json.loads(read_bytes(self._spark, self._path(version_count - 1)))
            if version_count
            else default
        )

    def put(self, value: Any) -> None:
        """Write `value` as a new version."""
        temp_path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        write_bytes(self._spark, temp_path, json.dumps(value).encode())
        rename(self._spark, temp_path, self._path(self._versions()))


class MultipartTable:
    """A table made of named parts, such as one per day or micro-batch. Rewriting a part supersedes its old version."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def parts(self) -> dict[str, str]:
        """Map each part name to the path of its latest committed write attempt, in name order."""
        success_markers = (
            marker.split("/")
            for marker in find(self.spark, self.folder, "*/*/_SUCCESS")
        )
        return {
            name: f"{self.folder}/{name}/{attempt}"
            for name, attempt, _ in success_markers
        }

    def put(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write a part and return its path. Readers see the previous version until the write commits."""
        attempts = find(self.spark, f"{self.folder}/{name}", "[0-9]*")
        path = f"{self.folder}/{name}/{int(attempts[-1]) + 1 if attempts else 1:06d}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path, partitionBy=partition_by)
        return path

    def read(self, paths: Iterable[str] | None = None) -> DataFrame:
        """Read the given paths from `parts`, or all parts by default."""
        paths = list(self.parts().values() if paths is None else paths)
        if not paths:
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .selectExpr(*self.schema.names)
        )


class DatePartitionedTable:
    """A date-partitioned table that a streaming job updates once per micro-batch.

    A manifest tracks each partition's directories and the last committed batch ID. This allows partition pruning on
    read and makes writes idempotent when Spark replays a micro-batch. Partition values are days since the Unix epoch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        date_column: str,
        max_parts: int = 16,
    ) -> None:
        self._files = MultipartTable(spark, f"{folder}/batches", schema)
        self._note = JsonStateStore(spark, f"{folder}/contents")
        self._date_column = date_column
        self._max_parts = max_parts

    def _contents(self) -> dict[str, Any]:
        return self._note.get({"batch_id": -1, "days": {}})

    def _read(self, partition_dirs: Iterable[list[str]]) -> DataFrame:
        return self._files.read(
            f"{self._files.folder}/{subdir}"
            for subdirs in partition_dirs
            for subdir in subdirs
        )

    def holds(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch_id <= self._contents()["batch_id"]

    def read(self, epoch_days: Collection[int] | None = None) -> DataFrame:
        """Read the partitions for the given epoch days, or all partitions by default."""
        partition_dirs = self._contents()["days"]
        if epoch_days is None:
            return self._read(partition_dirs.values())
        return self._read(
            partition_dirs.get(f"day={day}", []) for day in epoch_days
        ).filter(is_in_epoch_days(self._date_column, epoch_days))

    def read_from(self, start_date: date) -> DataFrame:
        """Read the partitions on or after `start_date`."""
        partition_values = (
            partition.removeprefix("day=") for partition in self._contents()["days"]
        )
        start_day = (start_date - date(1970, 1, 1)).days
        return self.read(
            [
                int(day)
                for day in partition_values
                if day != _NULL_PARTITION and int(day) >= start_day
            ]
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows. Partitions that have reached `max_parts` directories are compacted in the same write."""
        partition_dirs = self._contents()["days"]
        partitions_to_compact = {
            partition
            for partition in partition_dirs
            if len(partition_dirs[partition]) >= self._max_parts
        }
        existing_df = self._read(
            partition_dirs[partition] for partition in partitions_to_compact
        )
        self._store(
            df.select(*existing_df.columns).union(existing_df),
            batch_id,
            partitions_to_compact,
        )

    def replace_days(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite only the date partitions present in `df`."""
        self._store(
            df.select(*self._files.schema.names), batch_id, self._contents()["days"]
        )

    def _store(
        self, df: DataFrame, batch_id: int, overwrite_partitions: Collection[str]
    ) -> None:
        if self.holds(batch_id):
            return
        rebalanced_df = df.withColumn("day", F.unix_date(self._date_column)).hint(
            "rebalance", "day"
        )
        path = self._files.put(f"{batch_id:09d}", rebalanced_df, "day")
        partition_dirs = self._contents()["days"]
        for partition in find(self._files.spark, path, "day=*"):
            retained_dirs = (
                []
                if partition in overwrite_partitions
                else partition_dirs.get(partition, [])
            )
            partition_dirs[partition] = [
                *retained_dirs,
                f"{path}/{partition}".removeprefix(f"{self._files.folder}/"),
            ]
        self._note.put({"batch_id": batch_id, "days": partition_dirs})


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a full snapshot plus deltas.

    An upsert writes only the changed rows. After `max_changes` upserts, the table is compacted into a new generation's
    snapshot to keep reads cheap. Only the latest committed generation is read. Snapshots are sorted by the `sorted_by`
    columns, so a filter on the leading column skips most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        max_changes: int = 32,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._stored_schema = StructType(
            [*schema, *build_schema(_change=IntegerType(), _removed=BooleanType())]
        )
        self._columns = schema.names
        self._key = list(key)
        self._max_changes = max_changes
        self._sorted_by = sorted_by

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._generation().parts())

    def read(self) -> DataFrame:
        """Return the current rows. The returned DataFrame is isolated from later writes."""
        table = self._generation()
        delta_paths = table.parts()
        snapshot_path = delta_paths.pop(_FULL_SNAPSHOT, None)
        if not delta_paths:
            return table.read([snapshot_path] if snapshot_path else []).selectExpr(
                *self._columns
            )
        deltas_df = table.read(delta_paths.values())
        latest_df = (
            first_per_key(deltas_df, self._key, [F.desc("_change")])
            if len(delta_paths) > 1
            else deltas_df
        )
        current_df = latest_df.filter("NOT _removed")
        if snapshot_path:
            current_df = (
                table.read([snapshot_path])
                .join(deltas_df, self._key, "left_anti")
                .unionByName(current_df)
            )
        return current_df.selectExpr(*self._columns)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df` by writing a new snapshot."""
        df = df.selectExpr(*self._columns)
        self._generation(ahead=1).put(
            _FULL_SNAPSHOT, df.orderBy(*self._sorted_by) if self._sorted_by else df
        )

    def sync(self, df: DataFrame) -> None:
        """Update the table to match `df`, writing only the inserts, updates and deletes."""
        if not self.exists():
            self.replace(df)
            return
        old_df = self.read().select(*self._key, F.struct(*self._columns).alias("old"))
        new_df = df.select(*self._key, F.struct(*self._columns).alias("new"))
        diff_df = old_df.join(new_df, self._key, "full").filter("NOT old <=> new")
        self.upsert(
            diff_df.selectExpr("inline(array(nvl(new, old)))", "new IS NULL AS _gone"),
            removed="_gone",
        )

    def upsert(self, df: DataFrame, removed: str = "false") -> None:
        """Upsert `df`, which must have one row per key. Keys matching the SQL predicate `removed` are deleted."""
        table = self._generation()
        delta_number = 1 + len(table.parts().keys() - {_FULL_SNAPSHOT})
        table.put(
            f"change-{delta_number}",
            df.selectExpr(
                *self._columns, f"{delta_number} _change", f"{removed} AS _removed"
            ),
        )
        if delta_number >= self._max_changes:
            self.replace(self.read())

    def _generation(self, ahead: int = 0) -> MultipartTable:
        success_markers = find(
            self._spark, self._folder, f"*/{_FULL_SNAPSHOT}/*/_SUCCESS"
        )
        generation = (
            int(success_markers[-1].partition("/")[0]) if success_markers else 0
        )
        return MultipartTable(
            self._spark, f"{self._folder}/{generation + ahead:06d}", self._stored_schema
        )
