"""Pure-Python reference implementation of page parsing and loads, used to verify the Spark jobs."""

import json
import re
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cache
from urllib.parse import parse_qsl, urlsplit
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from hemicycle.entities import ENTITIES, Entity
from hemicycle.settings import PINNED_SETTINGS

ZONE = ZoneInfo("Europe/Amsterdam")


@dataclass
class ParsedPage:
    page_id: int
    api: str
    entity: str
    after_token: int
    next_token: int | None = None
    reasons: set[str] = field(default_factory=set)
    rows: list[dict] = field(default_factory=list)
    published: list[dict[str, bool]] = field(default_factory=list)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@cache
def all_pages(folder: str) -> list[ParsedPage]:
    pages = []
    for raw_page in sorted(table(folder, "api_pages"), key=lambda row: row["page_id"]):
        page = ParsedPage(
            raw_page["page_id"],
            raw_page["api"],
            raw_page["entity"],
            raw_page["after_token"],
        )
        entity = next((e for e in ENTITIES if e.name == page.entity), None)
        parser = {"feed": _parse_feed, "snapshot": _parse_snapshot}.get(page.api)
        try:
            if entity and parser:
                parser(page, entity, raw_page["body"])
            else:
                page.reasons.add("undeclared")
        except (ExpatError, json.JSONDecodeError, LookupError):
            page.reasons = {"malformed"}
        pages.append(page)
    return pages


def valid_pages(
    folder: str, api: str | None = None, entity: Entity | None = None
) -> list[ParsedPage]:
    return [
        page
        for page in all_pages(folder)
        if not page.reasons and api in (None, page.api)
        if entity is None or page.entity == entity.name
    ]


def landed_rows(folder: str, api: str | None, entity: Entity) -> list[dict]:
    """Return the rows of the valid pages, ordered by page and entry."""
    return [row for page in valid_pages(folder, api, entity) for row in page.rows]


def expected_checkpoint(folder: str, entity: Entity) -> int | None:
    journal_rows = [
        row for row in table(folder, "load_journal") if row["entity"] == entity.name
    ]
    return max({row["resume_token"] for row in journal_rows} - {None}, default=None)


def snapshot_head(folder: str, entity: Entity) -> int | None:
    if valid_pages(folder, "snapshot", entity):
        return min(
            page.after_token for page in all_pages(folder) if page.api == "snapshot"
        )
    return None


def first_gap_token(folder: str, entity: Entity, start_token: int) -> int | None:
    pages = [p for p in all_pages(folder) if (p.api, p.entity) == ("feed", entity.name)]
    valid_tokens = {
        page.after_token for page in pages if page.rows and not page.reasons
    }
    failed_tokens = {
        page.after_token
        for page in pages
        if page.reasons and page.after_token >= start_token
    }
    return min(failed_tokens - valid_tokens, default=None)


def pending_changes(folder: str, entity: Entity, start_token: int | None) -> list[dict]:
    if start_token is None:
        return []
    gap_token = first_gap_token(folder, entity, start_token)
    first_seen = {}
    for row in landed_rows(folder, "feed", entity):
        if row["resume_token"] > start_token and (
            gap_token is None or row["resume_token"] <= gap_token
        ):
            first_seen.setdefault(row["resume_token"], row)
    return list(first_seen.values())


def log_after_load(folder: str, entity: Entity) -> list[dict]:
    """Return the extract's expected log after an incremental load."""
    changes = pending_changes(folder, entity, expected_checkpoint(folder, entity))
    return table(folder, entity.table) + [
        {**row, "loaded_at": PINNED_SETTINGS.now} for row in changes
    ]


def log_after_rebuild(
    folder: str, entity: Entity, old_checkpoint: int | None = None
) -> list[dict]:
    """The rows that count in a log made from the snapshot and the feed alone."""
    start_token = max(
        filter(None, (old_checkpoint, snapshot_head(folder, entity))), default=None
    )
    return newest(
        landed_rows(folder, "snapshot", entity)
        + pending_changes(folder, entity, start_token)
    )


def current(rows: list[dict]) -> list[dict]:
    return [row for row in newest(rows) if not row["deleted"]]


def local_day(timestamp: datetime | None) -> date | None:
    return timestamp and timestamp.astimezone(ZONE).date()


def is_allowed(entity: str, field_name: str) -> bool:
    columns = next(e.columns for e in ENTITIES if e.name == entity)
    return field_name in {_plain(re.sub("_ids?$", "", column)) for column in columns}


def newest(rows: list[dict]) -> list[dict]:
    """Return the latest version of each record. Ties go to the last row in the list."""

    def version_key(row: dict) -> list:
        values = (row["source_updated"], row["resume_token"], row.get("loaded_at"))
        return [(value is not None, value) for value in values]

    return list({row["id"]: row for row in sorted(rows, key=version_key)}.values())


def _plain(name: str) -> str:
    return "".join(re.findall("[a-z0-9]", name.lower()))


def _cast_value(page: ParsedPage, dtype: str, value):
    try:
        if value is None or dtype == "string":
            return value
        if dtype == "timestamp":
            timestamp = datetime.fromisoformat(value)
            return timestamp.replace(tzinfo=timestamp.tzinfo or ZONE).astimezone(UTC)
        return int(value) if dtype == "bigint" else value in (True, "true")
    except ValueError:
        page.reasons.add("bad_value")


def _add_row(
    page: ParsedPage,
    record_id,
    deleted,
    source_updated,
    api_updated,
    token,
    payload: dict,
) -> None:
    page.rows.append(
        {
            "page_id": page.page_id,
            "entry_no": len(page.rows) + 1,
            "id": record_id,
            "deleted": deleted,
            "source_updated": _cast_value(page, "timestamp", source_updated),
            "api_updated": _cast_value(page, "timestamp", api_updated),
            "resume_token": token,
            "origin": page.api,
            **payload,
        }
    )


def _parse_snapshot(page: ParsedPage, entity: Entity, body: str) -> None:
    for item in json.loads(body)["value"]:
        raw_fields = {_plain(name): value for name, value in item.items()}
        payload = {
            column: (
                sorted(link["Id"] for link in raw_fields.get(_plain(column[:-4])) or [])
                if column.endswith("_ids")
                else _cast_value(page, dtype, raw_fields.get(_plain(column)))
            )
            for column, dtype in entity.columns.items()
        }
        timestamps = item.get("GewijzigdOp"), item.get("ApiGewijzigdOp")
        _add_row(
            page, item["Id"], item.get("Verwijderd") is True, *timestamps, None, payload
        )


def _elements(node, name: str | None = None) -> list:
    elements = [
        child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
    ]
    return [element for element in elements if name in (None, element.localName)]


def _attributes(node) -> dict[str, str]:
    return {name: value for (_, name), value in node.attributes.itemsNS()}


def _text(node) -> str | None:
    parts = [
        n.data
        for n in node.childNodes
        if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE)
    ]
    return None if _attributes(node).get("nil") == "true" else "".join(parts) or None


def _token(node) -> int | None:
    links = [
        link
        for link in map(_attributes, _elements(node, "link"))
        if link["rel"] == "next"
    ]
    token = (
        dict(parse_qsl(urlsplit(links[0]["href"]).query)).get("skiptoken", "")
        if links
        else ""
    )
    return int(token) if token.isdigit() else None


def _parse_feed(page: ParsedPage, entity: Entity, body: str) -> None:
    feed = _elements(minidom.parseString(body), "feed")[0]
    page.next_token = _token(feed)
    for entry in _elements(feed, "entry"):
        record = _elements(_elements(entry, "content")[0])[0]
        attrs = _attributes(record)
        deleted = attrs.get("verwijderd") == "true"
        children = [] if deleted else _elements(record)
        children = [
            (_plain(c.localName), _attributes(c).get("ref"), _text(c)) for c in children
        ]
        payload = {}
        for column, dtype in entity.columns.items():
            field_name = _plain(re.sub("_ids?$", "", column))
            links = [
                ref
                for name, ref, _ in children
                if name == field_name and ref is not None
            ]
            texts = [
                text
                for name, ref, text in children
                if name == field_name and ref is None
            ]
            if column.endswith("_ids"):
                payload[column] = sorted(links)
            elif column.endswith("_id"):
                payload[column] = links.pop() if links else None
                page.reasons.update("many_links" for _ in links)
            else:
                payload[column] = _cast_value(page, dtype, texts[-1] if texts else None)
        if _token(entry) is None:
            page.reasons.add("no_token")
        if record.localName.lower() != entity.name.lower():
            page.reasons.add("wrong_entity")
        populated_fields = {
            name for name, ref, text in children if ref is not None or text
        }
        page.published.append(
            {name: name in populated_fields for name, _, _ in children}
        )
        api_updated = next(map(_text, _elements(entry, "updated")), None)
        _add_row(
            page,
            attrs["id"],
            deleted,
            attrs.get("bijgewerkt"),
            api_updated,
            _token(entry),
            payload,
        )
