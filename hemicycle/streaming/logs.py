"""Generic change log jobs backed by Spark's state store.

Each micro-batch emits only the keys it updated, so its cost does not grow with the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.entities import Entity
from hemicycle.functions.times import local_date
from hemicycle.history.current_state import CurrentState
from hemicycle.operators.versions import version_rank
from hemicycle.sources.tables import Table
from hemicycle.streaming.job import StreamingJob


class LatestVersions(StreamingJob):
    """Maintains each record's latest version, retaining tombstones so consumers see deletions."""

    rereads_batch = False

    def __init__(self, spark: SparkSession, path: str, entity: Entity) -> None:
        super().__init__(spark, path)
        self._output = CurrentState(spark, f"{path}/newest", entity)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        row = F.struct(*(name for name in self._output.columns if name != "id"))
        latest = stream_df.groupBy("id").agg(F.max_by(row, version_rank()).alias("row"))
        return latest.select("id", "row.*")

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._output.table.append(batch_df)

    def rewrite(self) -> None:
        self._output.rewrite()

    def result(self) -> DataFrame:
        return self._output.rows()


class ChangeCounts(StreamingJob):
    """Counts published changes per entity and UTC day, ignoring duplicate deliveries.

    Expects the stream produced by `union_logs`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = """entity string, published_on date, changes bigint, tombstones bigint,
            last_token bigint"""
        self._counts = Table(spark, f"{path}/counts", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. In a
        # stream, `current_timestamp` is the micro-batch timestamp, which is stable across replays.
        return (
            stream_df.filter("resume_token IS NOT NULL")
            .withColumn("seen", F.current_timestamp())
            .groupBy("entity", "id", "resume_token", "api_updated", "deleted")
            .agg(F.min("seen").alias("first_seen"))
            .filter(F.col("first_seen") == F.current_timestamp())
        )

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        # Force evaluation: state is only committed if the batch runs, and a replay skips the write.
        if not batch_df.count():
            return
        increments = batch_df.select(
            "entity",
            local_date("api_updated", "UTC").alias("published_on"),
            F.expr("1L AS changes"),
            F.expr("if(deleted, 1L, 0L) AS tombstones"),
            F.expr("resume_token AS last_token"),
        )
        totals = increments.unionByName(self.result()).groupBy("entity", "published_on")
        totals = totals.agg(
            F.sum("changes").alias("changes"),
            F.sum("tombstones").alias("tombstones"),
            F.max("last_token").alias("last_token"),
        )
        self._counts.replace(totals, str(epoch_id))

    def result(self) -> DataFrame:
        return self._counts.read()
