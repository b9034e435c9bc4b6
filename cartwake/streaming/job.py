"""Base class and input reader shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.schemas import INPUT_SCHEMAS


def read_input_stream(
    spark: SparkSession, input_dir: str, input_name: str
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`, using the schema registered for `input_name`."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[input_name])
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint, state and tables in one directory accessible to all executors."""

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = base_dir
        self.rules = rules

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. The query stops once caught up, unless `every` sets a trigger interval."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer(*streams)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        return writer.start()

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""
