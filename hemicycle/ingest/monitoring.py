"""Loader monitoring: load status, checkpoint history, freshness and batch reconciliation."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.entities import ENTITIES, Entity
from hemicycle.functions.times import SECONDS_PER_DAY, local_date, seconds_between
from hemicycle.ingest.journal import current_checkpoints, table_ages
from hemicycle.ingest.loader import NOT_BOOTSTRAPPED, READY, RECOVERY_NEEDED
from hemicycle.operators.assertions import row_counts
from hemicycle.operators.joins import lookup_join
from hemicycle.sources.extract import Extract
from hemicycle.sources.literals import literal_table
from hemicycle.sources.warehouse import Warehouse

# The loader runs daily: one missed run is a warning, two are an error.
WARN_AFTER_HOURS, ERROR_AFTER_HOURS = 30, 54


def get_load_status(
    source: Warehouse | Extract, now: datetime, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return each entity's row count, checkpoint, table age and incremental load readiness."""
    logs = {
        entity.name: source.log(entity) for entity in entities if source.has_log(entity)
    }
    entity_tables = [(entity.name, entity.table) for entity in entities]
    counts = row_counts(source.spark, logs)
    state = (
        F.when(F.isnull("checkpoint_token"), NOT_BOOTSTRAPPED)
        .when(F.isnull("raw_rows"), RECOVERY_NEEDED)
        .otherwise(READY)
    )
    return (
        literal_table(source.spark, entity_tables, "entity string, table_name string")
        .join(counts.toDF("entity", "raw_rows"), "entity", "left")
        .join(current_checkpoints(source.checkpoints()), "entity", "left")
        .join(table_ages(source.ledger(), now), "table_name", "left")
        .withColumn("state", state)
        .drop("table_name")
    )


def get_checkpoint_history(checkpoints: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest `limit` checkpoints per entity, ranked by `recency` (1 is the latest)."""
    order = map(F.desc_nulls_last, ("recorded_at", "resume_token", "mode", "batch_id"))
    recency = F.row_number().over(Window.partitionBy("entity").orderBy(*order))
    recent = checkpoints.withColumn("recency", recency).filter(f"recency <= {limit}")
    return recent.selectExpr(
        "entity",
        "bigint(recency) AS recency",
        "resume_token",
        "mode",
        "batch_id",
        "recorded_at",
    )


def check_freshness(checkpoints: DataFrame, now: datetime) -> DataFrame:
    """Return a single row with the loader's freshness status as of `now`."""
    history = checkpoints.filter(F.col("recorded_at") <= F.lit(now))
    return _evaluate_freshness(
        history.agg(F.max("recorded_at").alias("last_recorded_at")), F.lit(now)
    )


def check_daily_freshness(checkpoints: DataFrame, today: date) -> DataFrame:
    """Evaluate freshness at noon UTC for each day from the first checkpoint through `today`."""
    # Assign each run to the first noon at or after its timestamp.
    shifted = F.expr("recorded_at + INTERVAL 12 HOURS - INTERVAL 1 MICROSECOND")
    runs = checkpoints.select(local_date(shifted, "UTC").alias("day"), "recorded_at")
    first_day = checkpoints.agg(
        F.least(local_date(F.min("recorded_at"), "UTC"), F.lit(today))
    )
    latest_runs = (
        runs.unionByName(first_day.toDF("day"), allowMissingColumns=True)
        .filter(F.col("day") <= F.lit(today))
        .groupBy("day")
        .agg(F.max("recorded_at").alias("last_recorded_at"))
    )
    # There is at most one row per day. Forward-fill each through the day before the next row.
    until = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), F.lit(today)
    )
    days = latest_runs.withColumn("until", until).withColumn(
        "day", F.explode(F.sequence("day", "until"))
    )
    noon = F.timestamp_seconds(
        F.expr(f"unix_date(day) * {SECONDS_PER_DAY}L + 12 * 3600")
    )
    return _evaluate_freshness(days, noon)


def reconcile_batches(logs: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the row count, token range and state of each feed batch in `logs`.

    A batch is `committed` if it has a checkpoint, `replayed` if it crashed but all its tokens
    appear in committed batches, and otherwise `open`.
    """
    batch_keys = ["entity", "batch_id"]
    rows = logs.filter("origin = 'feed'").select(*batch_keys, "resume_token")
    committed = checkpoints.select(
        *batch_keys, F.lit(True).alias("committed")
    ).distinct()
    token_counts = (
        lookup_join(rows, committed, batch_keys, "left")
        .groupBy(*rows.columns, "committed")
        .count()
    )
    # After aggregation, each token has at most one row per batch.
    token_window = Window.partitionBy("resume_token", "entity")
    is_token_committed = F.isnotnull("resume_token") & F.bool_or("committed").over(
        token_window
    )
    state_sql = """
        CASE WHEN any(committed) THEN 'committed' WHEN every(safe IS TRUE) THEN 'replayed'
        ELSE 'open' END"""
    return (
        token_counts.withColumn("safe", is_token_committed)
        .groupBy(*batch_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.min("resume_token").alias("first_token"),
            F.max("resume_token").alias("last_token"),
            F.expr(state_sql).alias("state"),
        )
    )


def _evaluate_freshness(runs: DataFrame, checked_at: Column) -> DataFrame:
    age = seconds_between("last_recorded_at", checked_at)
    status = (
        F.when(age <= WARN_AFTER_HOURS * 3600, "pass")
        .when(age <= ERROR_AFTER_HOURS * 3600, "warn")
        .otherwise("error")
    )
    return runs.select(
        checked_at.alias("checked_at"),
        "last_recorded_at",
        F.floor(age).alias("age_seconds"),
        status.alias("status"),
    )
