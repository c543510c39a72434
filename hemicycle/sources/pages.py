"""Read and write fetched API responses, one row per page.

The readers automatically detect which of two storage layouts is in use:

* Response files, `api=feed/entity=Stemming/page=<page_id>_<after_token>.xml` (or `.json`), each
  read as one row. `page=<page_id>_<after_token>` may also be a directory containing a single file.
  Spark skips zero-byte files, so store an empty response as a newline.
* Parquet files with many pages each, for volumes where file listing would dominate the read time.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hemicycle.sources.files import Location

FEED, SNAPSHOT = "feed", "snapshot"
PAGE_SCHEMA = (
    "page_id bigint, api string, entity string, after_token bigint, fetched_at timestamp, "
    "body string"
)
_FILE_PATH_PATTERN = (
    r"/api=([^/]+)/entity=([^/]+)/page=(-?\d+)_(-?\d+)(?:\.\w+|/[^/]+)$"
)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read all pages under `path`."""
    return _load(spark, spark.read, path)


def stream_pages(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream pages from `path`. At least one page must already exist to detect the layout."""
    return _load(
        spark, spark.readStream.option("maxFilesPerTrigger", files_per_batch), path
    )


def write_response_files(pages: DataFrame, folder: str) -> None:
    """Append each page's body to `folder` as a separate file."""
    responses = pages.selectExpr(
        "api", "entity", "concat(page_id, '_', after_token) AS page", "body"
    )
    responses.write.mode("append").partitionBy("api", "entity", "page").text(folder)


def _load(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    if not any(
        Location(spark, f"{path}/api={api}").exists() for api in (FEED, SNAPSHOT)
    ):
        return reader.schema(PAGE_SCHEMA).parquet(path)
    api, entity, page_id, after_token = (
        F.regexp_extract("_metadata.file_path", _FILE_PATH_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    path_error = F.raise_error(
        F.concat(F.lit("not named like a page: "), "_metadata.file_path")
    )
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.when(page_id == "", path_error)
        .otherwise(page_id)
        .cast("bigint")
        .alias("page_id"),
        api.alias("api"),
        entity.alias("entity"),
        after_token.cast("bigint").alias("after_token"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
