"""Base class for streaming jobs with a state directory and exactly-once batch processing."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A job that incrementally updates tables under ``root`` from a stream.

    All state is stored in that directory, so a new instance resumes where the last one stopped.
    There is no watermark, so late-arriving rows are always processed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start consuming ``stream``. The trigger defaults to ``availableNow``."""
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/offsets")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch. Must be idempotent, as Spark replays the last batch after a failure."""

    def flush(self) -> None:
        """Complete any deferred work once the input has ended."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""
