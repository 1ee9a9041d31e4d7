"""A streaming query paired with its output table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanewatch.session import tuned

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that checkpoints to ``output_dir``, next to its tables, and resumes from it."""

    spark: SparkSession
    writer: DataStreamWriter
    output_dir: str
    read: Callable[[], DataFrame]
    backlog_settings: Mapping[str, int] = field(default_factory=dict)
    finish: Callable[[], None] | None = None

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, call ``finish`` if set, and return the output table."""
        # By default, Spark launches one listing task per file in the backlog.
        listing_settings = {
            _LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism
        }
        with tuned(self.spark, {**listing_settings, **self.backlog_settings}):
            self._start(availableNow=True).awaitTermination()
        if self.finish:
            self.finish()
        return self.read()

    def keep_running(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll for new input every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        checkpoint_dir = f"{self.output_dir}/progress"
        return self.writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def micro_batch_idempotency_key(batch_id: int) -> str:
    """Return the label that makes a micro-batch write idempotent.

    After a restart, Spark replays an interrupted micro-batch with the same batch id.
    """
    return f"increment-{batch_id}"
