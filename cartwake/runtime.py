"""Helpers for materializing reused DataFrames in shared storage and running Spark actions concurrently."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartwake.sources.filesystem import temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, which must be accessible to all executors.

    On a cluster, set it with `spark.checkpoint.dir`. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not root:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="cartwake-")
    if not current_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so later reads see the same rows even after executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table, which allows column pruning and gives accurate size statistics.

    Unlike `materialize`, this does not preserve row order. Use it for DataFrames that are joined downstream: a
    checkpoint inherits its plan's size estimate, and iterative joins multiply those estimates until computing the
    statistics alone takes hours.
    """
    return _write_and_read_back(
        df.sparkSession, df, new_scratch_path(df.sparkSession, "pinned")
    )


def _write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize_as_table` whose tables are deleted on exit, for long-running jobs."""
    with temporary_folder(spark, get_checkpoint_root(spark)) as temp_dir:
        yield lambda df: _write_and_read_back(
            spark, df, f"{temp_dir}/{uuid.uuid4().hex}"
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    This lets small writes use the task slots that a large write leaves idle. All actions finish before any
    exception is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
