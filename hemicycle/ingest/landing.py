"""Convert validated pages into typed change log rows."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.entities import Entity
from hemicycle.functions.times import parse_timestamp
from hemicycle.operators.joins import lookup_join
from hemicycle.sources.scratch import materialize


def explode_page_records(validated_pages: DataFrame, zone: str) -> DataFrame:
    """Explode valid pages of any entity into one row per record; `entry_no` is 1-based per page."""
    # An inner explode would make Spark build the records twice, once to test for emptiness.
    records = validated_pages.select(
        "page_id", "entity", "api", F.posexplode_outer("records")
    )
    return records.filter("pos IS NOT NULL").select(
        "page_id",
        F.expr("pos + 1L AS entry_no"),
        "entity",
        "col.id",
        "col.deleted",
        parse_timestamp("col.source_updated", zone).alias("source_updated"),
        parse_timestamp("col.api_updated", zone).alias("api_updated"),
        "col.resume_token",
        F.expr("api AS origin"),
        "col.values",
    )


def cast_entity_records(records: DataFrame, entity: Entity, zone: str) -> DataFrame:
    """Filter to one entity's records and replace `entity` and `values` with its typed columns."""
    typed_columns = {
        name: _cast_value(f"values[{index}]", data_type, zone)
        for index, (name, data_type) in enumerate(entity.columns.items())
    }
    entity_records = records.filter(f"entity = '{entity.name}'")
    return entity_records.withColumns(typed_columns).drop("entity", "values")


def batch_id(origin: str, entity: Entity, started_at: datetime, number: int = 0) -> str:
    """Format a batch id, e.g. `feed-Stemming-20260901T043012-0`."""
    return "-".join(
        [
            origin,
            entity.name,
            f"{started_at.astimezone(UTC):%Y%m%dT%H%M%S}",
            str(number),
        ]
    )


def batch_id_column(
    origin: str, entity: Entity, started_at: datetime, number_col: str
) -> Column:
    """Build the column equivalent of `batch_id`, with batch numbers from `number_col`."""
    return F.concat(
        F.lit(batch_id(origin, entity, started_at, 0).removesuffix("0")), number_col
    )


def extract_batch_number() -> Column:
    """Extract the batch number from a log row's `batch_id`."""
    return F.substring_index("batch_id", "-", -1).cast("int")


def to_log_rows(
    records: DataFrame,
    entity: Entity,
    batch_id: str | Column,
    loaded_at: datetime | Column,
) -> DataFrame:
    """Add `batch_id` and `loaded_at` to typed records and select only the declared log columns."""
    with_metadata = records.withColumns(
        {"batch_id": F.lit(batch_id), "loaded_at": F.lit(loaded_at)}
    )
    return with_metadata.selectExpr(*entity.log_columns)


def with_snapshot_load_time(records: DataFrame, now: datetime) -> DataFrame:
    """Add `loaded_at` to snapshot records, which have no resume token to use as a tiebreaker.

    If a version is duplicated, the copy fetched last gets a load time one microsecond later, so
    it takes precedence during deduplication.
    """
    with_position = records.selectExpr(
        "*",
        "struct(id, entity, source_updated) AS version",
        "struct(page_id, entry_no) AS place",
    )
    duplicates = materialize(
        with_position.groupBy("version")
        .agg(F.expr("count(*) AS copies"), F.expr("max(place) AS last_place"))
        .filter("copies > 1")
    )
    tiebreaker = F.expr("if(place = last_place, 1, 0) * INTERVAL 1 MICROSECOND")
    loaded_at = (F.lit(now) + tiebreaker).alias("loaded_at")
    return lookup_join(with_position, duplicates, "version", "left").select(
        *records.columns, loaded_at
    )


def _cast_value(value_expr: str, data_type: str, zone: str) -> Column:
    if data_type == "timestamp":
        return parse_timestamp(F.expr(value_expr), zone)
    if data_type == "boolean":
        return F.expr(f"{value_expr} = 'true'")
    if data_type == "array<string>":
        ids = F.from_json(F.expr(value_expr), "array<struct<Id string>>")["Id"]
        return F.sort_array(F.coalesce(ids, F.array()))
    return F.expr(f"CAST({value_expr} AS {data_type})")
