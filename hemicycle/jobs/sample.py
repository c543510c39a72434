"""Export and load one sitting day as JSON Lines: a small, complete dataset for tests and local use."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hemicycle.entities import ENTITIES
from hemicycle.ingest.scope import select_day_sample
from hemicycle.operators.assertions import row_counts
from hemicycle.session import run_concurrently
from hemicycle.settings import Settings
from hemicycle.sources.extract import LogReader
from hemicycle.sources.jsonl import read_log_jsonl, write_log_jsonl
from hemicycle.sources.warehouse import Warehouse


def export_sample(
    spark: SparkSession, read_log: LogReader, day: date, folder: str, settings: Settings
) -> None:
    """Export one sitting day and all related records, overwriting any previous export."""
    sample = select_day_sample(read_log, day, settings)
    run_concurrently(
        spark, lambda entity: write_log_jsonl(sample[entity], entity, folder), ENTITIES
    )


def load_sample(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load an export into an empty warehouse, then store and return each log's row count."""
    if any(map(warehouse.has_log, ENTITIES)):
        raise FileExistsError(
            f"a sample needs an empty warehouse, but {warehouse.root} has logs"
        )
    logs = {
        entity: read_log_jsonl(warehouse.spark, entity, folder) for entity in ENTITIES
    }
    run_concurrently(
        warehouse.spark, lambda e: warehouse.log_table(e).append(logs[e]), ENTITIES
    )
    counts = row_counts(warehouse.spark, {e.table: warehouse.log(e) for e in ENTITIES})
    summary = warehouse.table(
        "results/sample_load", "log_table string, rows_loaded bigint"
    )
    summary.replace(counts.toDF("log_table", "rows_loaded").coalesce(1))
    return summary.read()
