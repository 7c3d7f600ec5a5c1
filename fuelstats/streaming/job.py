"""Base class that manages the output directory, checkpoint and execution of a streaming job."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fuelstats.sources import filesystem
from fuelstats.sources.versioned import VersionedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """A streaming job that maintains tables under ``base_dir`` and resumes from its checkpoint.

    Writes are idempotent: each table is versioned by batch ID, so a micro-batch retried after a
    failure overwrites its earlier attempt and nothing is counted twice. Jobs use no watermark, so
    late messages are never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform`'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result from the data written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``1 minute``), or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", filesystem.join(self.folder, "checkpoint"))
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        # State never expires, so keep it on disk in RocksDB. Queries read this setting at startup.
        conf = stream.sparkSession.conf
        if conf.get(_STATE_STORE_SETTING, None):
            return writer.start()
        conf.set(_STATE_STORE_SETTING, _ROCKSDB)
        try:
            return writer.start()
        finally:
            conf.unset(_STATE_STORE_SETTING)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: str, **table_options: tuple[str, ...]
    ) -> VersionedTable:
        """Define a versioned table under the job's directory."""
        return VersionedTable(
            self.spark, filesystem.join(self.folder, name), schema, **table_options
        )
