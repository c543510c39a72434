"""Test bootstrap, incremental loads, recovery and renewal. The feed's head token is always 100."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest

from hemicycle.entities import CASE, DECISION, ENTITIES, VOTE
from hemicycle.jobs import queries
from hemicycle.operators.versions import VERSION_ORDER, current_rows
from hemicycle.settings import PINNED_SETTINGS
from tests import by_hand
from tests.builders import feed_entry, feed_page, snapshot_page
from tests.compare import run_on_extracts, sorted_tuples

SNAPSHOT_ITEMS = [
    {"Id": vote, "Soort": "old", "GewijzigdOp": "2026-09-01"} for vote in "abc"
]
SNAPSHOT = snapshot_page(VOTE, SNAPSHOT_ITEMS)
CHANGES = feed_page(
    VOTE,
    [
        feed_entry("stemming", "c", 100, "<soort>before the head</soort>"),
        feed_entry("stemming", "a", 101, "<soort>new</soort>"),
        feed_entry("stemming", "b", 102, deleted=True),
        feed_entry("stemming", "d", 103, "<soort>new</soort>"),
    ],
    after=99,
)
EXPECTED_AFTER_CHANGES = [("a", "new"), ("c", "old"), ("d", "new")]


def settings_after(**timedelta_kwargs):
    return replace(
        PINNED_SETTINGS, now=PINNED_SETTINGS.now + timedelta(**timedelta_kwargs)
    )


def current(warehouse):
    return sorted_tuples(current_rows(warehouse.log(VOTE)), "id", "soort")


def checkpoints(warehouse):
    return sorted_tuples(warehouse.checkpoints(), "resume_token", "mode")


def votes_page(after_token, *tokens):
    return feed_page(
        VOTE,
        [feed_entry("stemming", f"v{token}", token) for token in tokens],
        after_token,
    )


def landed_tokens(warehouse):
    return [
        token
        for (token,) in sorted_tuples(warehouse.log(VOTE), "resume_token")
        if token
    ]


def test_snapshot_resync_detects_drift_per_record(spark, extracts):
    def version_key(row, columns=VERSION_ORDER):
        return [(row[name] is not None, row[name]) for name in columns]

    for folder, rows in run_on_extracts(
        spark, queries.snapshot_resync, *extracts
    ).items():
        expected = []
        for entity in ENTITIES:
            change_log, compared_columns = by_hand.table(folder, entity.table), [
                "deleted",
                *entity.columns,
            ]
            latest_by_id = {
                row["id"]: row for row in sorted(change_log, key=version_key)
            }
            snapshot_sort_key = partial(
                version_key, columns=("source_updated", "page_id", "entry_no")
            )
            items = sorted(
                by_hand.landed_rows(folder, "snapshot", entity), key=snapshot_sort_key
            )
            for record_id, item in {item["id"]: item for item in items}.items():
                drift = None, "unseen", [], True
                if stored_row := latest_by_id.get(record_id):
                    stored_version = version_key(stored_row)
                    snapshot_version = version_key(
                        {**item, "loaded_at": PINNED_SETTINGS.now}
                    )
                    changed_columns = sorted(
                        name
                        for name in compared_columns
                        if stored_row[name] != item[name]
                    )
                    content_status = "conflict" if changed_columns else "equal"
                    recency_status = (
                        "behind" if stored_version[0] < snapshot_version[0] else "ahead"
                    )
                    status = (
                        content_status
                        if stored_version[0] == snapshot_version[0]
                        else recency_status
                    )
                    drift = (
                        stored_row["source_updated"],
                        status,
                        changed_columns,
                        snapshot_version > stored_version,
                    )
                expected.append(
                    (entity.name, record_id, item["source_updated"], *drift)
                )
        assert sorted_tuples(rows) == sorted(expected)
