"""Generate a synthetic extract from small pools of edge-case values so that edge cases co-occur.

IDs are skewed: the first ID in each pool is a hot key that accounts for about a third of samples.
"""

import random
from xml.sax.saxutils import escape

from hemicycle import entities
from hemicycle.entities import ENTITIES, Entity
from tests.builders import feed_entry, feed_page, api_page, snapshot_page, utc

RECORD_COUNTS = {
    entities.VOTE: 2500,
    entities.DECISION: 90,
    entities.AGENDA_ITEM: 30,
    entities.SITTING: 24,
    entities.CASE: 90,
    entities.CASE_ACTOR: 300,
    entities.PERSON: 14,
    entities.PARTY: 10,
    entities.SEAT: 10,
    entities.ASSIGNMENT: 90,
}

# Boundary timestamps around the scope start, term changes, DST transitions, and the calendar end.
INSTANTS = [
    "2020-06-01T12:00:00",
    "2021-03-30T21:59:59",
    "2021-03-30T22:00:00",
    "2021-03-31T00:00:00",
    "2023-12-05T22:59:59",
    "2023-12-05T23:00:00",
    "2023-12-06T23:00:00",
    "2024-12-31T23:00:00",
    "2025-10-26T00:30:00",
    "2025-11-11T12:00:00",
    "2025-11-11T23:00:00",
    "2026-01-01T00:00:00",
    "2026-01-01T00:00:00.000001",
    "2026-06-01T22:00:00",
    "2026-06-02T12:00:00",
    "2026-09-28T12:00:00",
    "2027-09-28T12:00:00",
    "2027-09-28T22:00:00",
]
LOAD_TIMES = [
    "2025-02-11",
    "2025-07-01",
    "2025-12-31T23:59:59",
    "2026-03-01",
    "2026-08-25",
]
TEXTS = ["a", "B", "é", "", " ", " pad ", 'say "x"\\\n<b>&', "😀", "～", None]
CODES = {
    ("Stemming", "soort"): ["Voor"] * 5
    + ["Tegen"] * 3
    + ["Niet deelgenomen", "voor", None],
    ("Besluit", "stemmings_soort"): [
        "Met handopsteken",
        "Hoofdelijk",
        "Hoofdelijk ",
        None,
    ],
    ("Besluit", "besluit_soort"): ["Stemmen - aangenomen", "Stemmen - verworpen (x)"]
    * 3
    + [None],
    ("Zaak", "soort"): ["Motie"] * 4 + ["Amendement", "Begroting", "motie", None],
    ("ZaakActor", "relatie"): ["Indiener", "Medeindiener"] * 3 + ["indiener", None],
    ("ZaakActor", "actor_fractie"): ["a", "B", "é", "😀", "no party recorded", None],
    ("Fractie", "afkorting"): ["a", "B", "é", "😀", "～", "", None],
}


def generate_fuzz_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    logs = {entity.table: _random_log(rng, entity) for entity in ENTITIES}
    return {**logs, "load_journal": _journal(rng), "api_pages": _random_pages(rng)}


def _random_record_id(rng: random.Random, entity: Entity) -> str:
    return f"{entity.name}-{0 if rng.random() < 1 / 3 else rng.randrange(RECORD_COUNTS[entity])}"


def _random_value(rng: random.Random, entity: Entity, column: str):
    data_type = entity.columns[column]
    parent = {e.table: e for e in ENTITIES}.get(
        column.rpartition("_id")[0] + "_changes"
    )
    if data_type == "array<string>":
        return sorted(
            _random_record_id(rng, parent)
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
        )
    if (
        parent
        and (entity, column) == (entities.VOTE, "persoon_id")
        and rng.random() < 0.6
    ):
        return None
    if parent:
        return (
            _random_record_id(rng, parent)
            if rng.random() < 0.94
            else rng.choice([None, "unknown"])
        )
    if data_type == "timestamp":
        return rng.choice([*map(utc, INSTANTS), None, None])
    if data_type == "bigint":
        return rng.choice([0, 1, 2, 75, 150, None])
    if data_type == "boolean":
        return rng.choice([True, False, None])
    return rng.choice(CODES.get((entity.name, column), TEXTS))


def _random_log(rng: random.Random, entity: Entity) -> list[dict]:
    row_by_version, rows = {}, []
    for _ in range(RECORD_COUNTS[entity] * 4):
        token, deleted = rng.choice([None, rng.randrange(1, 120)]), rng.random() < 0.07
        row = {
            "id": _random_record_id(rng, entity),
            "deleted": deleted,
            "source_updated": rng.choice([*map(utc, INSTANTS), None]),
            "api_updated": rng.choice([*map(utc, INSTANTS), None]),
            "resume_token": token,
            "origin": "snapshot" if token is None and rng.random() < 0.97 else "feed",
            "batch_id": f"batch-{rng.randrange(40)}",
            "loaded_at": utc(rng.choice(LOAD_TIMES)),
            "zaak_ids": [],
            **{
                name: _random_value(rng, entity, name)
                for name in entity.columns
                if not deleted
            },
        }
        # Rows that tie on the version key are exact duplicates.
        version_key = (row["id"], row["source_updated"], token, row["loaded_at"])
        rows += [row_by_version.setdefault(version_key, row)] * rng.choice([1, 1, 1, 2])
    return rows


def _journal(rng: random.Random) -> list[dict]:
    timestamps = [
        "2026-08-14T06:00:00",
        "2026-09-20T12:00:00",
        "2026-09-22T06:00:00",
        "2026-09-29",
    ]
    rows = []
    for entity in ENTITIES:
        for token in [
            100,
            *(rng.choice([None, 5, 99]) for _ in range(rng.randrange(30))),
        ]:
            rows.append(
                {
                    "kind": "checkpoint",
                    "recorded_at": utc(
                        rng.choice([*timestamps, "2026-08-02T12:00:00.000001"])
                    ),
                    "entity": (
                        entity.name if token == 100 else rng.choice([entity.name, None])
                    ),
                    "resume_token": token,
                    "mode": rng.choice(["feed", "idle", None]),
                    "batch_id": rng.choice([f"batch-{rng.randrange(40)}", None]),
                }
            )
        for _ in range(rng.randrange(4)):
            rows.append(
                {
                    "kind": "ledger",
                    "recorded_at": utc(rng.choice(timestamps)),
                    "step": rng.choice(["feed", "renew", None]),
                    "table_name": entity.table,
                    "bytes_written": rng.choice([50_000, 250_000, 1, None]),
                }
            )
    return rows


def _random_pages(rng: random.Random) -> list[dict]:
    pages = [
        api_page("archive", "Stemming", "{}"),
        api_page("snapshot", "Verslag", '{"value":[]}', 104),
    ]
    for entity in ENTITIES:
        page_size = RECORD_COUNTS[entity] // 2
        for head_token in (105, 106, 107):
            items = [_random_snapshot_item(rng, entity) for _ in range(page_size)]
            pages.append(snapshot_page(entity, items, head_token))
        for after_token in (90, 100, 100, 120, 140, 140, 160):
            tokens = rng.choices(
                range(after_token + 1, after_token + 25), k=rng.choice([0, 8, 20])
            )
            entries = [_random_feed_entry(rng, entity, token) for token in tokens]
            if rng.random() < 0.2:
                entries.append(
                    feed_entry(rng.choice([entity.name, "verslag"]), "x", None)
                )
            pages.append(feed_page(entity, entries, after_token))
    rng.shuffle(pages)
    return [{"page_id": page_id, **page} for page_id, page in enumerate(pages)]


def _random_published_time(rng: random.Random) -> str | None:
    return rng.choice(
        [None, *(text + rng.choice(["", "Z", "+02:00"]) for text in INSTANTS)]
    )


def _random_snapshot_item(rng: random.Random, entity: Entity) -> dict:
    item = {
        "Id": _random_record_id(rng, entity),
        "Verwijderd": rng.choice([False] * 12 + [None, True]),
        "GewijzigdOp": _random_published_time(rng),
    }
    for column, data_type in entity.columns.items():
        value = (
            _random_published_time(rng)
            if data_type == "timestamp"
            else _random_value(rng, entity, column)
        )
        is_list = isinstance(value, list)
        item[column.removesuffix("_ids").title()] = (
            [{"Id": v} for v in value] if is_list else value
        )
    return item


def _random_feed_entry(rng: random.Random, entity: Entity, token: int) -> str:
    children = ["<d:extra-Field>x</d:extra-Field>"] * rng.randrange(3)
    for column, data_type in entity.columns.items():
        value = (
            _random_published_time(rng)
            if data_type == "timestamp"
            else _random_value(rng, entity, column)
        )
        tag = column.rpartition("_id")[0] or column
        if value is None:
            children.append(rng.choice([f'<d:{tag} i:nil="true"/>', ""]))
        elif tag != column:
            ref_ids = value if isinstance(value, list) else [value]
            children += [f'<d:{tag} ref="{ref_id}"/>' for ref_id in ref_ids]
        else:
            text = (
                str(value).lower()
                if data_type == "boolean" and rng.random() < 0.5
                else str(value)
            )
            children.append(f"<d:{tag}>{escape(text)}</d:{tag}>")
    rng.shuffle(children)
    record_id = _random_record_id(rng, entity)
    deleted = rng.random() < 0.1
    return feed_entry(
        entity.name,
        record_id,
        token,
        "".join(children),
        _random_published_time(rng),
        deleted,
    )
