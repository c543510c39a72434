"""Named queries over an extract for page validation, landing and loader monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.entities import DECISION, ENTITIES, PERSON, SITTING, VOTE, Entity
from hemicycle.functions.text import recode
from hemicycle.functions.times import local_date
from hemicycle.ingest import landing, monitoring, scope, validation
from hemicycle.operators.joins import union_all
from hemicycle.settings import PINNED_SETTINGS
from hemicycle.sources.extract import Extract, union_logs
from hemicycle.sources.jsonl import read_log_jsonl, write_log_jsonl
from hemicycle.sources.pages import FEED, SNAPSHOT
from hemicycle.sources.scratch import materialize, new_scratch_path
from hemicycle.sources.warehouse import Warehouse


def page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid pages and return their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    validation.quarantine(
        warehouse, validation.validate_pages(Extract(spark, folder).pages())
    )
    return validation.explode_rejection_reasons(warehouse.quarantine.read())


def feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change records from valid feed pages, with their positions and timestamps."""
    return landing.explode_page_records(
        _read_validated_pages(spark, folder, FEED), PINNED_SETTINGS.zone
    ).select(
        "page_id",
        "entry_no",
        "entity",
        "id",
        "deleted",
        "resume_token",
        "api_updated",
        "source_updated",
    )


def snapshot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records from valid snapshot pages, with their timestamps."""
    return landing.explode_page_records(
        _read_validated_pages(spark, folder, SNAPSHOT), PINNED_SETTINGS.zone
    ).select(
        "page_id",
        "entry_no",
        "entity",
        "id",
        "deleted",
        "api_updated",
        "source_updated",
    )


def feed_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields published by the feed and whether each is allowlisted."""
    return validation.audit_fields(Extract(spark, folder).pages())


def land_feed_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse votes from valid feed pages, append them to a new log and return the typed rows."""
    pages = Extract(spark, folder).pages().filter(F.col("api") == FEED)
    return _append_to_new_log(_parse_entity_rows(pages, VOTE), VOTE)


def land_sittings(spark: SparkSession, folder: str) -> DataFrame:
    """Return sittings from both APIs, with parsed timestamps and the local sitting date."""
    return _parse_entity_rows(Extract(spark, folder).pages(), SITTING).select(
        "page_id",
        "entry_no",
        "id",
        "deleted",
        "origin",
        "source_updated",
        "api_updated",
        "datum",
        "aanvangstijd",
        "eindtijd",
        "besloten",
        "onderwerp",
        local_date("datum", PINNED_SETTINGS.zone).alias("sitting_on"),
    )


def land_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return decisions from both APIs in a common schema, with sorted arrays of case IDs."""
    return _parse_entity_rows(Extract(spark, folder).pages(), DECISION)


def land_persons_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Append persons from both APIs to a new log and return them, with public fields only."""
    return _append_to_new_log(
        _parse_entity_rows(Extract(spark, folder).pages(), PERSON), PERSON
    )


def snapshot_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records in the snapshot scope."""
    return union_all(
        rows.selectExpr(f"'{entity.name}' AS entity", "id", "source_updated")
        for entity, rows in scope.snapshot_scope(
            Extract(spark, folder).log, PINNED_SETTINGS
        ).items()
    )


def log_jsonl_round_trip(
    spark: SparkSession, folder: str, entity: Entity = DECISION
) -> DataFrame:
    """Export a full log as JSON Lines and read it back."""
    export_path = new_scratch_path(spark, "export")
    write_log_jsonl(Extract(spark, folder).log(entity), entity, export_path)
    return read_log_jsonl(spark, entity, export_path)


def load_status(
    spark: SparkSession, folder: str, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return each entity's row count, checkpoint, table age and incremental load readiness."""
    return monitoring.get_load_status(
        Extract(spark, folder), PINNED_SETTINGS.now, entities
    )


def checkpoint_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 20 checkpoints per entity."""
    return monitoring.get_checkpoint_history(Extract(spark, folder).checkpoints())


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loader's freshness status for each day."""
    return monitoring.check_daily_freshness(
        Extract(spark, folder).checkpoints(), PINNED_SETTINGS.today
    )


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each feed batch as committed, replayed after a crash, or open."""
    extract = Extract(spark, folder)
    return monitoring.reconcile_batches(union_logs(extract.log), extract.checkpoints())


def _read_validated_pages(spark: SparkSession, folder: str, api: str) -> DataFrame:
    return validation.validate_pages(
        Extract(spark, folder).pages().filter(F.col("api") == api)
    )


def _parse_entity_rows(pages: DataFrame, entity: Entity) -> DataFrame:
    validated = validation.validate_pages(
        pages.filter(F.col("entity") == entity.name), [entity]
    )
    return landing.cast_entity_records(
        landing.explode_page_records(validated, PINNED_SETTINGS.zone),
        entity,
        PINNED_SETTINGS.zone,
    )


def _append_to_new_log(rows: DataFrame, entity: Entity) -> DataFrame:
    """Append the rows to a new log and return them with their page positions."""
    rows = materialize(rows)
    batch_ids = {
        api: landing.batch_id(api, entity, PINNED_SETTINGS.now)
        for api in (FEED, SNAPSHOT)
    }
    log_rows = landing.to_log_rows(
        rows, entity, recode("origin", batch_ids), PINNED_SETTINGS.now
    )
    Warehouse.temporary(rows.sparkSession).log_table(entity).append(log_rows)
    return rows
