"""Entry points that run the streaming jobs over an extract, reading its files in place.

A job rerun with the same `Following.path` processes only the files added since its last run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.entities import VOTE
from hemicycle.plans.models import Models
from hemicycle.settings import UNLIMITED_SETTINGS, Settings
from hemicycle.sources.extract import Extract, LogReader, union_logs
from hemicycle.sources.files import Location
from hemicycle.sources.pages import stream_pages
from hemicycle.sources.scratch import new_scratch_path
from hemicycle.sources.warehouse import Warehouse
from hemicycle.streaming.job import StreamingJob, stream_log
from hemicycle.streaming.landing import FeedLanding
from hemicycle.streaming.logs import ChangeCounts, LatestVersions
from hemicycle.streaming.signers import SignerMatches, union_actor_and_case_logs
from hemicycle.streaming.votes import LiveAgreement, LiveTally


@dataclass(frozen=True)
class Following:
    """Options for running a streaming job.

    Attributes:
        path: directory for checkpoints and results; defaults to a temporary directory.
        inbox: input directory for the streamed tables; defaults to that of the static tables.
        files_per_batch: maximum number of files per table in one micro-batch.
        every: trigger interval, like `1 minute`; if unset, the job stops once it has caught up.
        settings: pipeline settings, which provide the current time and the scope.
    """

    path: str | None = None
    inbox: str | None = None
    files_per_batch: int = 1000
    every: str | None = None
    settings: Settings = UNLIMITED_SETTINGS

    def job_path(self, spark: SparkSession) -> str:
        return self.path or new_scratch_path(spark, "stream")

    def logs(self, spark: SparkSession, folder: str) -> LogReader:
        input_dir = self.inbox or folder
        return lambda e: stream_log(
            spark, e, f"{input_dir}/{e.table}*", self.files_per_batch
        )

    def run(self, job: StreamingJob, stream_df: DataFrame) -> StreamingJob:
        job.start(stream_df, self.every).awaitTermination()
        return job


def stream_feed_landing(
    spark: SparkSession, folder: str, how: Following = Following()
) -> DataFrame:
    """Stream feed pages into initially empty logs and count the deliveries of each change."""
    root = how.job_path(spark)
    input_dir = how.inbox or folder
    if not Location(spark, root).children():
        Warehouse.copy_of(Extract(spark, folder), root, entities=[])
    warehouse = Warehouse(spark, root)
    has_pages_dir = Location(spark, f"{input_dir}/api_pages").exists()
    pages_path = (
        f"{input_dir}/api_pages" if has_pages_dir else f"{input_dir}/api_pages.parquet*"
    )
    job = FeedLanding(warehouse, how.settings, clock=lambda: how.settings.now)
    how.run(job, stream_pages(spark, pages_path, how.files_per_batch))
    change_key = ["entity", "resume_token", "id", "deleted", "source_updated"]
    return (
        union_logs(warehouse.log)
        .groupBy(change_key)
        .agg(F.count("*").alias("deliveries"))
    )


def stream_current_votes(
    spark: SparkSession, folder: str, how: Following = Following()
) -> DataFrame:
    """Stream the vote log and return the latest version of each vote, including tombstones."""
    job = LatestVersions(spark, how.job_path(spark), VOTE)
    return how.run(job, how.logs(spark, folder)(VOTE)).result()


def stream_change_counts(
    spark: SparkSession, folder: str, how: Following = Following()
) -> DataFrame:
    """Stream all logs and return the number of changes published per entity and day."""
    job = ChangeCounts(spark, how.job_path(spark))
    return how.run(job, union_logs(how.logs(spark, folder))).result()


def stream_decision_tally(
    spark: SparkSession, folder: str, how: Following = Following()
) -> DataFrame:
    """Stream the vote log and return the seat totals for and against each decision."""
    job = LiveTally(spark, how.job_path(spark))
    return how.run(job, how.logs(spark, folder)(VOTE)).result()


def stream_party_agreement(
    spark: SparkSession, folder: str, how: Following = Following()
) -> DataFrame:
    """Stream the vote log and return the incrementally maintained party agreement mart."""
    job = LiveAgreement(
        Models.of_extract(spark, folder, how.settings), how.job_path(spark)
    )
    return how.run(job, how.logs(spark, folder)(VOTE)).result()


def stream_actor_case_match(
    spark: SparkSession, folder: str, how: Following = Following()
) -> DataFrame:
    """Stream the actor and case logs and return each signer with the state of their case."""
    job = SignerMatches(spark, how.job_path(spark))
    return how.run(job, union_actor_and_case_logs(how.logs(spark, folder))).result()
