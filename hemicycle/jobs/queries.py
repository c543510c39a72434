"""Jobs exposed as named queries. Each runs in a temporary warehouse and never modifies the extract."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.entities import DECISION, ENTITIES, VOTE, Entity
from hemicycle.ingest.renewal import renew_raw_tables
from hemicycle.ingest.resync import resync
from hemicycle.jobs.build import build_warehouse, build_model_inventory
from hemicycle.jobs.daily import run_daily
from hemicycle.jobs.refresh import MonthlyAgreement
from hemicycle.jobs.sample import export_sample, load_sample
from hemicycle.operators.assertions import row_counts
from hemicycle.operators.joins import union_all
from hemicycle.operators.versions import current_rows
from hemicycle.plans.models import Models
from hemicycle.plans.storage import mart_table
from hemicycle.settings import PINNED_SETTINGS, UNLIMITED_SETTINGS, Settings
from hemicycle.sources.extract import Extract, union_logs
from hemicycle.sources.jsonl import read_log_jsonl
from hemicycle.sources.literals import literal_table
from hemicycle.sources.scratch import new_scratch_path
from hemicycle.sources.warehouse import Warehouse

BATCH_ROWS = 5000
SAMPLE_DAY = date(2026, 6, 2)
LAST_REFRESH = datetime(2026, 8, 25, tzinfo=UTC)


def snapshot_resync(
    spark: SparkSession, folder: str, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Reload the snapshot into a copy of the logs and report drift per record."""
    extract = Extract(spark, folder)
    return resync(
        Warehouse.copy_of(extract), extract.pages(), UNLIMITED_SETTINGS, entities
    )


def warehouse_build(
    spark: SparkSession, folder: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build all models, write the marts and run the checks; return each model's row count."""
    warehouse = Warehouse.copy_of(Extract(spark, folder))
    return build_model_inventory(build_warehouse(warehouse, settings).resolved)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline on a copy of the logs and return the rebuilt agreement mart."""
    extract = Extract(spark, folder)
    warehouse = Warehouse.copy_of(extract)
    run_daily(warehouse, extract.pages(), PINNED_SETTINGS)
    return mart_table(warehouse, "mart_party_agreement").read()


def raw_table_renewal(
    spark: SparkSession, folder: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Renew a copy of the raw tables if due, and return each table's age and row count."""
    warehouse = Warehouse.copy_of(Extract(spark, folder))
    renewal = renew_raw_tables(warehouse, settings)
    tables = [
        (name, renewal.age_days.get(name), renewal.renewed) for name in renewal.rows
    ]
    counts = row_counts(spark, renewal.rows).toDF("table_name", "row_count")
    schema = "table_name string, age_days bigint, renewed boolean"
    return literal_table(spark, tables, schema).join(counts, "table_name")


def day_sample_export(
    spark: SparkSession, folder: str, day: date = SAMPLE_DAY
) -> DataFrame:
    """Export one sitting day and count the exported versions of each record."""
    export_path = _export_day_sample(spark, folder, day)
    exported_rows = union_logs(
        lambda entity: read_log_jsonl(spark, entity, export_path)
    )
    return exported_rows.groupBy("entity", "id").agg(F.count("*").alias("versions"))


def sample_load_and_build(
    spark: SparkSession, folder: str, day: date = SAMPLE_DAY
) -> DataFrame:
    """Build a warehouse from a one-day sample export and return its overview mart."""
    warehouse = Warehouse.temporary(spark)
    load_sample(warehouse, _export_day_sample(spark, folder, day))
    return build_warehouse(warehouse, PINNED_SETTINGS).models.mart_overview


def agreement_incremental_refresh(
    spark: SparkSession, folder: str, since: datetime = LAST_REFRESH
) -> DataFrame:
    """Build the agreement mart as of `since`, refresh it incrementally and flag changed rows."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    mart = MonthlyAgreement(spark, new_scratch_path(spark, "agreement"))
    mart.build(models.as_loaded_before(since))
    baseline = mart.read()
    mart.refresh(models, since)
    unchanged = baseline.withColumn("changed", F.lit(False))
    return (
        mart.read().join(unchanged, baseline.columns, "left").fillna(True, ["changed"])
    )


def _read_current_records(warehouse: Warehouse, entity: Entity) -> DataFrame:
    rows = current_rows(warehouse.log(entity))
    return rows.select(
        "id", "source_updated", "resume_token", "origin", *entity.columns
    )


def _export_day_sample(spark: SparkSession, folder: str, day: date) -> str:
    export_path = new_scratch_path(spark, "sample")
    export_sample(spark, Extract(spark, folder).log, day, export_path, PINNED_SETTINGS)
    return export_path
