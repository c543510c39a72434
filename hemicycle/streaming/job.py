"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hemicycle.entities import Entity
from hemicycle.session import state_partition_count

# State grows with the logs, and Spark's default state store would keep all of it on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Number of micro-batches between compactions of a job's small appended files.
COMPACTION_INTERVAL = 100


def stream_log(
    spark: SparkSession, entity: Entity, path: str, files_per_batch: int
) -> DataFrame:
    """Read a change log as a stream, discovering Parquet files recursively under `path`."""
    reader = spark.readStream.schema(entity.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


class StreamingJob(ABC):
    """Base class for streaming jobs whose micro-batches update tables under `path`."""

    # Whether `process` reads its micro-batch more than once, which makes it worth caching.
    rereads_batch = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, with Spark-managed state."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Write the results of one micro-batch. The last one may be replayed after a restart."""

    def rewrite(self) -> None:
        """Compact the tables that micro-batches append to, without changing any results."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, running at an interval like `1 minute` or until caught up."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/progress")
            .foreachBatch(self._on_batch)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _state_store_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        if self.rereads_batch:
            batch_df.persist()
        try:
            self.process(batch_df, epoch_id)
        finally:
            batch_df.unpersist()
        if (epoch_id + 1) % COMPACTION_INTERVAL == 0:
            self.rewrite()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this block, unless already configured."""
    defaults = {
        **STATE_STORE_CONF,
        "spark.sql.shuffle.partitions": state_partition_count(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
