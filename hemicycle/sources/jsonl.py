"""Lossless export and import of change logs as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.entities import Entity
from hemicycle.operators.versions import VERSION_ORDER
from hemicycle.sources.files import Location
from hemicycle.sources.tables import FULL, CommitLog

# Keep null fields and format timestamps like 2026-03-04 10:15:20.123456+00:00.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}


def write_log_jsonl(log_df: DataFrame, entity: Entity, folder: str) -> None:
    """Export a change log sorted by id and version, superseding any previous export."""
    # Break ties on the input partition id so that large numbers of duplicates do not skew the sort.
    sorted_df = (
        log_df.withColumn("_input", F.spark_partition_id())
        .orderBy("id", *VERSION_ORDER, "_input")
        .select(*entity.log_columns)
    )
    commit_log = CommitLog(log_df.sparkSession, f"{folder}/{entity.table}")
    commit_log.add(sorted_df.write.format("json").options(**JSON_WRITE_OPTIONS), FULL)


def read_log_jsonl(spark: SparkSession, entity: Entity, folder: str) -> DataFrame:
    """Read the latest export of a change log in `folder`, falling back to `<log>.jsonl`.

    Blank lines are skipped. The read fails on any line that does not match the log's schema.
    """
    path = (
        CommitLog(spark, f"{folder}/{entity.table}").newest()
        or f"{folder}/{entity.table}.jsonl"
    )
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"{folder} holds no export of {entity.table}")
    return (
        spark.read.schema(entity.schema)
        .options(mode="FAILFAST", timeZone="UTC")
        .json(path)
    )
