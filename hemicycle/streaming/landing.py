"""Streaming ingestion of feed pages."""

import json
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.entities import ENTITIES, Entity
from hemicycle.ingest import journal, landing
from hemicycle.ingest.journal import Checkpoint
from hemicycle.ingest.loader import append_to_logs, check_budget
from hemicycle.ingest.positions import page_extents, token_of
from hemicycle.ingest.validation import validate_pages, quarantine
from hemicycle.settings import Settings
from hemicycle.sources.files import Location
from hemicycle.sources.pages import FEED
from hemicycle.sources.scratch import materialized
from hemicycle.sources.warehouse import LANDING_STREAM, Warehouse
from hemicycle.streaming.job import StreamingJob


class FeedLanding(StreamingJob):
    """Appends changes from incoming pages to each entity's log, and quarantines invalid pages.

    Pages may arrive out of order, so filtering on an advancing checkpoint would drop late ones.
    Instead, each entity's start token is fixed at initial setup and all later changes are ingested.
    The job records its pages' token ranges, and batch loads are rejected while those have a gap.
    """

    rereads_batch = False

    def __init__(
        self,
        warehouse: Warehouse,
        settings: Settings,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ) -> None:
        super().__init__(warehouse.spark, f"{warehouse.root}/{LANDING_STREAM}")
        self.warehouse = warehouse
        self.settings = settings
        self.clock = clock
        setup_file = Location(self.spark, f"{self.path}/setup.json")
        if not setup_file.exists():
            start_tokens = journal.feed_positions(warehouse.checkpoints(), ENTITIES)
            setup_file.create_text(
                json.dumps({"since": clock().isoformat(), "starts": start_tokens})
            )
        setup = json.loads(setup_file.read_text())
        self.since = datetime.fromisoformat(setup["since"])
        self.starts = setup["starts"]

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        settings = replace(self.settings, now=self.clock())
        check_budget(
            self.warehouse, settings, [e for e in ENTITIES if e.name in self.starts]
        )
        # Labels and batch IDs must be deterministic so that replays are idempotent.
        label = f"{self.since:%Y%m%dT%H%M%S}-{epoch_id}"
        with materialized(
            validate_pages(batch_df.filter(F.col("api") == FEED)), "entity"
        ) as validated:
            quarantine(self.warehouse, validated)
            records = landing.explode_page_records(validated, settings.zone)
            changes = records.filter(F.col("resume_token") > token_of(self.starts))
            max_tokens = dict(
                changes.groupBy("entity").agg(F.max("resume_token")).collect()
            )
            changed_entities = [
                entity for entity in ENTITIES if entity.name in max_tokens
            ]
            batch_ids = {
                e.name: landing.batch_id(FEED, e, self.since, epoch_id)
                for e in changed_entities
            }

            def build_log_rows(entity: Entity) -> DataFrame:
                typed_df = landing.cast_entity_records(changes, entity, settings.zone)
                return landing.to_log_rows(
                    typed_df, entity, batch_ids[entity.name], settings.now
                )

            append_to_logs(
                self.warehouse, changed_entities, build_log_rows, FEED, settings, label
            )
            if changed_entities:
                token_ranges = page_extents(validated).withColumn(
                    "start_token", token_of(self.starts)
                )
                self.warehouse.streamed_pages.append(
                    token_ranges.hint("rebalance"), label
                )
        checkpoints = [
            Checkpoint(name, token, FEED, batch_ids[name])
            for name, token in max_tokens.items()
        ]
        journal.record_checkpoints(self.warehouse, checkpoints, settings.now, label)

    def rewrite(self) -> None:
        if (pages_table := self.warehouse.streamed_pages).exists():
            pages_table.replace(pages_table.read())
