"""Test data builders for log rows, API pages and complete extracts. All data is synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hemicycle.entities import ENTITIES, Entity

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
PAGE_COLUMNS = {
    "page_id": "bigint",
    "api": "string",
    "entity": "string",
    "after_token": "bigint",
    "fetched_at": "timestamp",
    "body": "string",
}
JOURNAL_COLUMNS = {
    "recorded_at": "timestamp",
    "kind": "string",
    "entity": "string",
    "resume_token": "bigint",
    "mode": "string",
    "batch_id": "string",
    "step": "string",
    "table_name": "string",
    "bytes_written": "bigint",
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(rows: list[dict], columns: dict[str, str]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(rows, schema)


def log_row(
    record_id: str,
    updated: str | None = "2025-01-01",
    token: int | None = None,
    **columns,
) -> dict:
    """Build a log row, with origin `feed` if a token is given and `snapshot` otherwise."""
    return {
        "id": record_id,
        "deleted": False,
        "source_updated": updated and utc(updated),
        "resume_token": token,
        "origin": "snapshot" if token is None else "feed",
        "batch_id": "batch",
        "loaded_at": utc("2025-06-01"),
        "zaak_ids": [],
        **columns,
    }


def log_df(spark: SparkSession, entity: Entity, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, entity.log_columns))


def pages_df(spark: SparkSession, pages: list[dict]) -> DataFrame:
    """Build a DataFrame of pages, defaulting each `page_id` to the page's zero-based index."""
    rows = [{"page_id": index, **page} for index, page in enumerate(pages)]
    return spark.createDataFrame(arrow_table(rows, PAGE_COLUMNS))


def api_page(api: str, entity: str, body: str, after: int = 100) -> dict:
    fetched_at = utc("2026-09-27")
    return {
        "api": api,
        "entity": entity,
        "after_token": after,
        "fetched_at": fetched_at,
        "body": body,
    }


def feed_entry(
    element: str,
    record_id: str,
    token: int | str | None,
    children: str = "",
    updated: str | None = "2026-09-20T10:00:00",
    deleted: bool | str = False,
) -> str:
    """Build the XML for one feed page entry."""
    href = f"https://api.example/Feed?category={element}&amp;skiptoken={token}"
    link = "" if token is None else f'<link rel="next" href="{href}"/>'
    deleted_flag = str(deleted).lower() if isinstance(deleted, bool) else deleted
    updated_attr = "" if updated is None else f"d:bijgewerkt={quoteattr(updated)}"
    return (
        f"<entry><updated>2026-09-21T08:00:00.1234567Z</updated>{link}<content>"
        f'<d:{element} id="{record_id}" {updated_attr} d:verwijderd="{deleted_flag}">{children}</d:{element}>'
        "</content></entry>"
    )


def feed_page(entity: Entity, entries: list[str], after: int = 100) -> dict:
    namespaces = 'xmlns="urn:example:atom" xmlns:d="urn:example:data" xmlns:i="urn:example:instance"'
    body = f"<?xml version='1.0' encoding='utf-8'?>\n<feed {namespaces}>{''.join(entries)}</feed>"
    return api_page("feed", entity.name, body, after)


def snapshot_page(entity: Entity, items: list[dict], head_token: int = 100) -> dict:
    return api_page("snapshot", entity.name, json.dumps({"value": items}), head_token)


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write an extract from rows keyed by table name. Omitted tables are written empty."""
    schemas = {entity.table: entity.log_columns for entity in ENTITIES}
    schemas |= {"api_pages": PAGE_COLUMNS, "load_journal": JOURNAL_COLUMNS}
    assert set(tables) <= set(schemas)
    folder.mkdir(exist_ok=True)
    for name in schemas:
        pq.write_table(
            arrow_table(tables.get(name, []), schemas[name]), folder / f"{name}.parquet"
        )
    return str(folder)
