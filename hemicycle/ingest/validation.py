"""Validate pages against their entity's schema. Each page is accepted or rejected as a whole.

Rejection reasons:

    undeclared      the API or entity is unknown
    malformed       the body cannot be parsed, or an entry has no record with an ID
    no_token        a feed entry has no resume token
    wrong_entity    a record does not belong to the requested entity
    many_links      a record has multiple references where only one is allowed
    bad_value       a declared numeric or timestamp field cannot be parsed

Each page stays a single row, so all entities are validated in one pass without a shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.entities import ENTITIES, PERSONAL_PREFIX, PRIVATE_FIELDS, Entity
from hemicycle.functions.text import normalize_name
from hemicycle.functions.times import parse_timestamp
from hemicycle.ingest.decoding import LINK_MARKER, decode_pages, evaluate_once
from hemicycle.sources.pages import FEED, SNAPSHOT
from hemicycle.sources.warehouse import Warehouse

IS_VALID = "size(reasons) = 0"

# Detect person records in bodies that may not parse. References to a person do not match.
_XML_TAG_PREFIX = r"<(?:[\w.-]+:)?"
_PERSONAL_FIELD_PATTERN = f"(?:{'|'.join([*PRIVATE_FIELDS, 'achternaam'])})"
_PERSON_RECORD_PATTERN = "(?i)" + "|".join(
    [
        rf"{_XML_TAG_PREFIX}content\b[^<>]*>\s*{_XML_TAG_PREFIX}{PERSONAL_PREFIX}",
        rf"{_XML_TAG_PREFIX}{PERSONAL_PREFIX}[^<>]*[\s:]id\s*=",
        rf"{_XML_TAG_PREFIX}{_PERSONAL_FIELD_PATTERN}[\s>]",
        rf'"{_PERSONAL_FIELD_PATTERN}"\s*:',
        rf"metadata#{PERSONAL_PREFIX}",
    ]
)


def validate_pages(
    pages: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    *,
    withhold_persons: bool = True,
) -> DataFrame:
    """Return each page with its rejection `reasons` or, if it is valid, its `records`.

    Records keep only declared fields: `values` holds a string for each entity column, with
    arrays serialized in the snapshot format. `body` is retained only for rejected pages. With
    `withhold_persons`, it is also redacted from rejected pages that belong to a person entity
    or contain a person record under any other entity.
    """
    has_pii = F.col("entity").startswith(PERSONAL_PREFIX) | F.col("body").rlike(
        _PERSON_RECORD_PATTERN
    )
    omit_body = F.expr(IS_VALID) | (F.lit(withhold_persons) & has_pii)
    validated_pages = _decode_and_validate(pages, entities).withColumn(
        "withheld", omit_body
    )
    return validated_pages.selectExpr(
        "page_id",
        "api",
        "entity",
        "after_token",
        "fetched_at",
        "if(withheld, NULL, body) AS body",
        "reasons",
        "next_token",
        f"if({IS_VALID}, records, array()) AS records",
    )


def explode_rejection_reasons(validated_pages: DataFrame) -> DataFrame:
    """Return one row per rejected page and reason."""
    return validated_pages.selectExpr(
        "page_id", "explode(reasons) AS reason", "api", "entity"
    )


def quarantine(warehouse: Warehouse, validated_pages: DataFrame) -> None:
    """Append rejected pages not yet in quarantine, with their reasons. Skip the write if none."""
    rejected = validated_pages.filter(f"NOT {IS_VALID}").drop("next_token", "records")
    if rejected.isEmpty():
        return
    if warehouse.quarantine.exists():
        page_key = F.struct("page_id", "api", "entity", "after_token").alias("fetch")
        existing = warehouse.quarantine.read().select(page_key)
        rejected = (
            rejected.select("*", page_key)
            .join(existing, "fetch", "left_anti")
            .drop("fetch")
        )
        if rejected.isEmpty():
            return
    warehouse.quarantine.append(rejected.hint("rebalance"))


def audit_fields(pages: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Count how often each entity's fields are present and non-null on valid feed pages.

    Counts cover non-deleted records, and `allowlisted` indicates whether the field is ingested.
    Field values never leave the task that read them.
    """
    feed = _decode_and_validate(pages.filter(F.col("api") == FEED), entities)
    records = feed.selectExpr(
        "entity", "declared", f"inline(if({IS_VALID}, entries, NULL))"
    )

    def strip_link_markers(names: str) -> str:
        return f"transform({names}, name -> replace(name, '{LINK_MARKER}'))"

    fields = records.selectExpr(
        "entity",
        f"{strip_link_markers('names')} AS published",
        f"{strip_link_markers('filter(names, (name, n) -> values[n] IS NOT NULL)')} AS filled",
        f"{strip_link_markers('declared.name')} AS allowed",
    ).selectExpr("*", "explode(array_distinct(published)) AS field")
    return fields.groupBy("entity", "field").agg(
        F.expr("count(*) AS entries"),
        F.expr("count_if(array_contains(filled, field)) AS filled"),
        F.expr("any(array_contains(allowed, field)) AS allowlisted"),
    )


def _decode_and_validate(pages: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    return (
        decode_pages(pages)
        .withColumn("declared", _declared_fields(entities))
        .withColumn("records", _project_allowlisted_fields())
        .select("*", evaluate_once(_build_rejection_reasons()).alias("reasons"))
    )


def _declared_fields(entities: Sequence[Entity]) -> Column:
    """Look up the API field `name` and data type (`kind`) of each column of the page's entity."""

    def to_api_field_name(api: str, column: str) -> str:
        base_name = column.removesuffix("_ids").removesuffix("_id")
        if api == FEED and base_name != column:
            return LINK_MARKER + normalize_name(base_name)
        return normalize_name(column.removesuffix("_ids"))

    declarations = {
        f"{api} {entity.name}": [
            {"name": to_api_field_name(api, name), "kind": dtype}
            for name, dtype in entity.columns.items()
        ]
        for api in (FEED, SNAPSHOT)
        for entity in entities
    }
    schema = "map<string, array<struct<name string, kind string>>>"
    return F.from_json(F.lit(json.dumps(declarations)), schema)[
        F.expr("api || ' ' || entity")
    ]


def _project_allowlisted_fields() -> Column:
    """Project each entry to one value per declared column, dropping undeclared fields."""
    links = "filter(e.values, (id, n) -> e.names[n] = c.name)"
    return F.expr(f"""
        transform(entries, e -> struct(
            e.id, e.deleted, e.resume_token, e.source_updated, e.api_updated,
            transform(declared, c -> if(
                c.kind = 'array<string>' AND api = '{FEED}',
                to_json(transform({links}, id -> struct(id AS Id))),
                get(e.values, array_position(e.names, c.name) - 1)
            )) AS values
        ))""")


def _build_rejection_reasons() -> Column:
    def is_invalid_timestamp(value: Column) -> Column:
        return value.isNotNull() & parse_timestamp(value, "UTC").isNull()

    def is_invalid_field(field: Column, value: Column) -> Column:
        is_invalid_number = value.isNotNull() & value.try_cast("bigint").isNull()
        dtype = field["kind"]
        return F.when(dtype == "bigint", is_invalid_number).when(
            dtype == "timestamp", is_invalid_timestamp(value)
        )

    def is_invalid_record(record: Column) -> Column:
        has_invalid_field = F.array_contains(
            F.zip_with("declared", record["values"], is_invalid_field), True
        )
        return (
            is_invalid_timestamp(record["source_updated"])
            | is_invalid_timestamp(record["api_updated"])
            | has_invalid_field
        )

    multiple_links_sql = f"""
        exists(declared, c -> c.kind = 'string' AND startswith(c.name, '{LINK_MARKER}')
            AND exists(entries, e -> size(e.names) - size(array_remove(e.names, c.name)) > 1))"""
    rules = {
        "no_token": F.expr(
            f"api = '{FEED}' AND exists(entries, e -> e.resume_token IS NULL)"
        ),
        "wrong_entity": F.expr(
            "exists(entries, e -> lower(e.element) != lower(entity))"
        ),
        "many_links": F.expr(multiple_links_sql),
        "bad_value": F.exists("records", is_invalid_record),
    }
    reasons = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in rules.items()))
    )
    return (
        F.when(F.isnull("declared"), F.lit(["undeclared"]))
        .when(
            F.expr("entries IS NULL OR exists(entries, e -> e.id IS NULL)"),
            F.lit(["malformed"]),
        )
        .otherwise(reasons)
    )
