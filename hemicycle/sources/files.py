"""Path operations on any file system Spark supports: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self.hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        listing = self.file_system.listStatus(self.hadoop_path)
        return sorted(status.getPath().getName() for status in listing)

    def folders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        listing = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return sorted(
            status.getPath().getName() for status in listing if status.isDirectory()
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to `target` on the same file system."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not move {self.absolute()} to {target.absolute()}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        if self.exists():
            raise FileExistsError(self.absolute())
        temp_path = self.hadoop_path.suffix(f".{uuid4().hex}")
        stream = self.file_system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.file_system.rename(temp_path, self.hadoop_path):
            raise OSError(f"could not create {self.absolute()}")
