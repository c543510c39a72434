"""Parquet tables with atomic writes.

Each write goes to a new numbered directory under the table and is committed once its `_SUCCESS`
marker exists. `000007-full` replaces all earlier data and `000008-more` appends to it. Commits are
never modified or deleted, so readers see a consistent snapshot during a write and after a failed
one. Cleaning up superseded directories is left to the storage administrator. Concurrent writers
to the same table are not supported.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hemicycle.operators.schemas import enforce_schema
from hemicycle.sources.files import Location
from hemicycle.sources.literals import literal_table
from hemicycle.sources.scratch import COMPRESSION_CODEC

FULL, MORE = "full", "more"
# Partition column that assigns each row to a staged append.
PART_COLUMN = "part_no"
_FOLDER_NAME_PATTERN = re.compile(rf"(\d+)-({FULL}|{MORE})(?:-(.+))?")


class Commit(NamedTuple):
    number: int
    kind: str
    label: str | None
    path: str


class PreparedAppends:
    """Appends that are staged but not yet committed to the table."""

    def __init__(
        self, spark: SparkSession, folder: str, free_paths: Iterator[str]
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._free_paths = free_paths

    def size(self, part_no: int) -> int:
        """Return the size in bytes of a staged append."""
        return self._files(part_no).size()

    def commit(self, part_no: int) -> None:
        """Publish a staged append as the table's next commit."""
        path = next(self._free_paths)
        self._files(part_no).move_to(Location(self.spark, path))
        Location(self.spark, f"{path}/_SUCCESS").create_text("")

    def _files(self, part_no: int) -> Location:
        return Location(self.spark, f"{self._folder}/{PART_COLUMN}={part_no}")


class CommitLog:
    """A sequence of numbered commit directories under one path, in any file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def _started(self) -> list[Commit]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, Location(self.spark, self.path).children()
        )
        commits = [
            Commit(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        ]
        return sorted(commits, key=lambda commit: commit.number, reverse=True)

    def _is_complete(self, commit: Commit) -> bool:
        return Location(self.spark, f"{commit.path}/_SUCCESS").exists()

    def current(self) -> Iterator[Commit]:
        """Yield the commits in the current snapshot, newest first."""
        for commit in filter(self._is_complete, self._started()):
            yield commit
            if commit.kind == FULL:
                return

    def newest(self) -> str | None:
        """Return the path of the latest completed commit, or None if there is none."""
        return next((commit.path for commit in self.current()), None)

    def superseded(self) -> list[str]:
        """Return the paths of replaced commits and failed writes, which new readers do not need."""
        current = list(self.current())
        older_commits = [
            c for c in self._started() if current and c.number < current[0].number
        ]
        return [commit.path for commit in older_commits if commit not in current]

    def add(
        self,
        writer: DataFrameWriter,
        kind: str,
        label: str | None = None,
        save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.save,
    ) -> str:
        """Write the next commit and return its path.

        `label` is an idempotency key: retrying a completed write, as a restarted stream does,
        returns the existing path without writing again.
        """
        commits = self._started()
        for commit in commits:
            if label and commit.label == label and self._is_complete(commit):
                return commit.path
        next_number = commits[0].number + 1 if commits else 1
        path = f"{self.path}/{next_number:06d}-{kind}" + (f"-{label}" if label else "")
        save(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"),
            path,
        )
        return path

    @contextmanager
    def prepared(self, writer: DataFrameWriter) -> Iterator[PreparedAppends]:
        """Stage one append per `PART_COLUMN` value in one job. Discard uncommitted ones on exit."""
        next_number = max((commit.number for commit in self._started()), default=0) + 1
        free_paths = (
            f"{self.path}/{number:06d}-{MORE}" for number in count(next_number)
        )
        # Never marked complete, so `superseded` lists this directory if the process crashes.
        staging_path = f"{next(free_paths)}-{uuid4().hex}"
        try:
            writer.partitionBy(PART_COLUMN).save(f"{staging_path}/parts")
            yield PreparedAppends(self.spark, f"{staging_path}/parts", free_paths)
        finally:
            staging_dir = Location(self.spark, staging_path)
            staging_dir.file_system.delete(staging_dir.hadoop_path, True)


class Table:
    """A table with an explicit schema that supports appends and full overwrites.

    `seed` supplies initial rows stored elsewhere. Reads include them until the table is
    overwritten, which provides a writable, zero-copy clone of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        seed: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.writes = CommitLog(spark, path)
        self._seed = seed

    def exists(self) -> bool:
        return self._seed is not None or self.writes.newest() is not None

    def without_seed(self) -> "Table":
        """Return this table without its seed rows."""
        return Table(self.spark, self.writes.path, self.schema)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes are not visible in the result."""
        commits = list(self.writes.current())
        if not commits:
            return (
                self._seed()
                if self._seed
                else literal_table(self.spark, [], self.schema)
            )
        df = self._load([commit.path for commit in commits])
        is_overwritten = commits[-1].kind == FULL
        return df.unionByName(self._seed()) if self._seed and not is_overwritten else df

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append `df`, creating the table if needed, and return the bytes written."""
        return self._write(df, MORE, label)

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table and return the bytes written. `df` may read from this table."""
        return self._write(df, FULL, label)

    def prepared(self, df: DataFrame) -> AbstractContextManager[PreparedAppends]:
        """Stage one append per `PART_COLUMN` value in one job, to be committed individually."""
        return self.writes.prepared(_writer(df, f"{self.schema}, {PART_COLUMN} int"))

    def _write(self, df: DataFrame, kind: str, label: str | None) -> int:
        writer = _writer(df, self.schema)
        return Location(
            self.spark, self.writes.add(writer, kind, label, self._save)
        ).size()

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.save(folder)

    def _load(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)


def find_superseded_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the superseded directories of every table, export and report at or below `path`."""
    yield from CommitLog(spark, path).superseded()
    for name in Location(spark, path).folders():
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            yield from find_superseded_folders(spark, f"{path}/{name}")


def _writer(df: DataFrame, schema: str) -> DataFrameWriter:
    return (
        enforce_schema(df, schema)
        .write.format("parquet")
        .option("compression", COMPRESSION_CODEC)
    )
