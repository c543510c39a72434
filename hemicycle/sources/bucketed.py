"""Bucketed Spark tables that can be joined and grouped on their keys without a shuffle."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hemicycle.session import state_partition_count
from hemicycle.sources.files import Location
from hemicycle.sources.tables import Table


class BucketedTable(Table):
    """A `Table` bucketed by `keys`. The session that creates it fixes the bucket count.

    Spark reads bucketing metadata only from its catalog. Each read or write therefore temporarily
    registers its directories as an external table, so no persistent metastore is needed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, Location(spark, path).absolute(), schema)
        self.keys = list(keys)
        bucket_count_file = Location(spark, f"{path}/buckets.txt")
        if not bucket_count_file.exists():
            bucket_count_file.create_text(str(state_partition_count(spark)))
        self.buckets = int(bucket_count_file.read_text())

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table's bucketing."""
        return df.repartition(self.buckets, *self.keys)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching `keys_df`. The table is scanned but not sorted or shuffled."""
        lookup_keys = self.aligned(keys_df.select(self.keys).distinct()).hint(
            "shuffle_hash"
        )
        return self.read().join(lookup_keys, self.keys, "left_semi")

    def append(self, df: DataFrame, label: str | None = None) -> int:
        return self.append_aligned(self.aligned(df), label)

    def append_aligned(self, df: DataFrame, label: str | None = None) -> int:
        """Append the output of `aligned` without a shuffle, even if it has since been materialized.

        Unaligned rows are still bucketed correctly, but produce one file per task and bucket.
        """
        return super().append(df, label)

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        with self._catalog_name() as table_name:
            writer.bucketBy(self.buckets, self.keys).option("path", folder).saveAsTable(
                table_name
            )

    def _load(self, folders: list[str]) -> DataFrame:
        folder_names = ",".join(folder.rpartition("/")[2] for folder in folders)
        location = f"{self.writes.path}/{{{folder_names}}}".replace("'", r"\'")
        bucket_spec = (
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.buckets} BUCKETS"
        )
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"hemicycle_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
