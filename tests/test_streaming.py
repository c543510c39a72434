from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hemicycle.entities import CASE, CASE_ACTOR, ENTITIES, VOTE
from hemicycle.sources.extract import union_logs
from hemicycle.sources.tables import CommitLog
from hemicycle.streaming import queries
from hemicycle.streaming.job import stream_log
from hemicycle.streaming.logs import ChangeCounts
from hemicycle.streaming.signers import SignerMatches, union_actor_and_case_logs
from tests import by_hand
from tests.builders import arrow_table, feed_entry, log_row
from tests.compare import run_on_extracts, sorted_tuples
from tests.house import house_logs, party_vote

FIRST_VOTES = house_logs()["stemming_changes"][:5]
LATER_VOTES = [
    *house_logs()["stemming_changes"][4:],
    party_vote("d1", "C", "Voor", "2026-01-01", 1),
    party_vote("d1", "B", "Tegen", "2008-01-01", 2),
    party_vote("d2", "B", "Voor", "2026-01-01", 3, besluit_id="d1"),
    log_row("d2-A", "2026-01-01", 4, deleted=True),
]


class StreamInbox:
    """Source directories for streaming change logs. Each file is read as one micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()
        for entity in ENTITIES:
            (folder / entity.table).mkdir(parents=True)

    def deliver(self, entity, rows):
        path = self.folder / entity.table / f"{next(self.numbers)}.parquet"
        pq.write_table(arrow_table(rows, entity.log_columns), path)

    def stream(self, entity):
        return stream_log(self.spark, entity, str(self.folder / entity.table), 1)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInbox(spark, tmp_path / "inbox")


@pytest.fixture
def with_stops(monkeypatch):
    """Runs a job again and again, making it fail once after its write to each table."""

    def run_with_failures(drain):
        original_add, failed_tables = CommitLog.add, set()

        def add_then_fail_once(self, *args):
            path = original_add(self, *args)
            if self.path not in failed_tables:
                failed_tables.add(self.path)
                raise OSError("stopped for the test")
            return path

        with monkeypatch.context() as patch:
            patch.setattr(CommitLog, "add", add_then_fail_once)
            while True:
                try:
                    return drain()
                except (StreamingQueryException, OSError) as exc:
                    assert "stopped for the test" in str(exc)

    return run_with_failures


def test_change_counts_ignore_late_duplicates(spark, tmp_path, inbox, with_stops):
    job = ChangeCounts(spark, str(tmp_path / "job"))
    changes_df = union_logs(inbox.stream, [VOTE])
    inbox.deliver(VOTE, [log_row("a", token=1), log_row("from the snapshot")])
    job.drain(changes_df)
    inbox.deliver(VOTE, [log_row("a", token=1), log_row("a", token=2, deleted=True)])
    with_stops(lambda: job.drain(changes_df))
    assert sorted_tuples(job.result()) == [("Stemming", None, 2, 1, 2)]


def test_signer_match_state_updates_regardless_of_arrival_order(
    spark, tmp_path, inbox, with_stops
):
    job = SignerMatches(spark, str(tmp_path / "job"))

    def process_change(entity, row, runner=lambda drain: drain()):
        inbox.deliver(entity, [row])
        runner(lambda: job.drain(union_actor_and_case_logs(inbox.stream)))
        return sorted_tuples(job.result(), "state", "case_type")

    assert process_change(
        CASE_ACTOR, log_row("a", zaak_id="c", relatie="Indiener")
    ) == [("waiting", None)]
    assert process_change(CASE, log_row("c", soort="Motie"), with_stops) == [
        ("matched", "motion")
    ]
    assert process_change(CASE, log_row("c", token=1, deleted=True)) == [
        ("case_deleted", None)
    ]
    assert process_change(CASE_ACTOR, log_row("a", token=2, relatie="Indiener")) == [
        ("no_case", None)
    ]
    assert (
        process_change(
            CASE_ACTOR, log_row("a", token=3, zaak_id="c", relatie="Behandelaar")
        )
        == []
    )


def test_stream_ingests_every_delivery_after_checkpoint(spark, extracts):
    for folder, result in run_on_extracts(
        spark, queries.stream_feed_landing, *extracts
    ).items():
        checkpoints = {
            entity: by_hand.expected_checkpoint(folder, entity) for entity in ENTITIES
        }
        expected_counts = Counter(
            (
                entity.name,
                row["resume_token"],
                row["id"],
                row["deleted"],
                row["source_updated"],
            )
            for entity, checkpoint in checkpoints.items()
            for row in by_hand.landed_rows(folder, "feed", entity)
            if row["resume_token"] > checkpoint
        )
        assert len(result) == len(expected_counts)
        assert {row[:-1]: row[-1] for row in sorted_tuples(result)} == expected_counts
