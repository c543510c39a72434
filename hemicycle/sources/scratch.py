"""Materialize intermediate tables in the cluster's shared checkpoint directory.

The tables survive executor loss. They are stored in a per-application scratch directory that is
deleted when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hemicycle.session import is_local
from hemicycle.sources.files import Location

# Random ids account for most of the warehouse's size. Spark's default codec cannot compress them,
# whereas zstd halves their size.
COMPRESSION_CODEC = "zstd"

_SCRATCH_FOLDER_NAME = f"hemicycle-{uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the application's scratch directory."""
    root = f"{get_checkpoint_dir(spark)}/{_SCRATCH_FOLDER_NAME}"
    scratch_dir = Location(spark, root)
    if not scratch_dir.exists():
        scratch_dir.file_system.mkdirs(scratch_dir.hadoop_path)
        scratch_dir.file_system.deleteOnExit(scratch_dir.hadoop_path)
    return f"{root}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write `rows` to scratch storage and read them back to truncate their lineage.

    Downstream plans read Parquet, so they get column pruning and accurate size statistics.
    """
    return _write_and_reload(
        rows, new_scratch_path(rows.sparkSession, "table"), partition_by, compression
    )


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so that scratch tables do not accumulate."""
    path = new_scratch_path(rows.sparkSession, "table")
    try:
        yield _write_and_reload(rows, path, partition_by, compression)
    finally:
        _delete_scratch_path(rows.sparkSession, path)


class IterationMaterializer:
    """Materialize each iteration of a loop, then delete the previous iteration's files."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_path, self._path = self._path, new_scratch_path(
            rows.sparkSession, "step"
        )
        materialized_df = _write_and_reload(rows, self._path)
        if previous_path:
            _delete_scratch_path(rows.sparkSession, previous_path)
        return materialized_df


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    location = Location(spark, path)
    location.file_system.delete(location.hadoop_path, True)


def _write_and_reload(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
