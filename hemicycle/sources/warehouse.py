"""Warehouse tables stored under a single root directory.

raw/<log>              one append-only change log per entity
raw/checkpoints        feed offsets committed by loads
raw/storage_ledger     the size of every write
quarantine             pages that failed validation
page_index             the token range of each feed page parsed by a load
marts/<mart>           materialized models
results/<name>         data quality check results and run summaries
report                 versions of the report document
streams/<job>          streaming job checkpoints and state
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hemicycle.entities import ENTITIES, Entity
from hemicycle.sources.extract import CHECKPOINT_SCHEMA, LEDGER_SCHEMA, Extract
from hemicycle.sources.files import Location
from hemicycle.sources.pages import PAGE_SCHEMA
from hemicycle.sources.scratch import new_scratch_path
from hemicycle.sources.tables import Table

CHECKPOINTS = "checkpoints"
LEDGER = "storage_ledger"
QUARANTINE_SCHEMA = f"{PAGE_SCHEMA}, reasons array<string>"
PAGE_INDEX_SCHEMA = (
    "page_id bigint, entity string, after_token bigint, last_token bigint"
)
STREAMED_PAGES_SCHEMA = f"{PAGE_INDEX_SCHEMA}, start_token bigint"
LANDING_STREAM = "streams/feed_landing"
_ORIGIN_FILE = "origin.json"


class Warehouse:
    """A warehouse at `root`, which is empty until the first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        origin_file = Location(spark, f"{self.root}/{_ORIGIN_FILE}")
        origin = json.loads(origin_file.read_text()) if origin_file.exists() else None
        self._origin = Extract(spark, origin["extract"]) if origin else None
        self._origin_logs = origin["logs"] if origin else []
        self.checkpoint_table = self.table(
            f"raw/{CHECKPOINTS}",
            CHECKPOINT_SCHEMA,
            self._origin.checkpoints if origin else None,
        )
        self.ledger_table = self.table(
            f"raw/{LEDGER}", LEDGER_SCHEMA, self._origin.ledger if origin else None
        )
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)
        self.page_index = self.table("page_index", PAGE_INDEX_SCHEMA)
        self.streamed_pages = self.table(
            f"{LANDING_STREAM}/pages", STREAMED_PAGES_SCHEMA
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse scoped to the lifetime of the Spark application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def copy_of(
        cls,
        extract: Extract,
        root: str | None = None,
        entities: Sequence[Entity] = ENTITIES,
    ) -> "Warehouse":
        """Create a warehouse seeded with the extract's journal and its logs for `entities`.

        The extract's files are read in place until the tables are rewritten, and are never
        modified. Without `root`, the copy is scoped to the lifetime of the Spark application.
        """
        root = root or new_scratch_path(extract.spark, "warehouse")
        if Location(extract.spark, root).children():
            raise FileExistsError(f"{root} is not empty")
        origin = {
            "extract": Location(extract.spark, extract.folder).absolute(),
            "logs": [entity.table for entity in entities if extract.has_log(entity)],
        }
        Location(extract.spark, f"{root}/{_ORIGIN_FILE}").create_text(
            json.dumps(origin)
        )
        return cls(extract.spark, root)

    def table(
        self, name: str, schema: str, seed: Callable[[], DataFrame] | None = None
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, seed)

    def log_table(self, entity: Entity) -> Table:
        seed = (
            partial(self._origin.log, entity)
            if entity.table in self._origin_logs
            else None
        )
        return self.table(f"raw/{entity.table}", entity.schema, seed)

    def raw_tables(self) -> dict[str, Table]:
        """Return the ten change logs and the two control tables, keyed by name."""
        logs = {entity.table: self.log_table(entity) for entity in ENTITIES}
        return {**logs, CHECKPOINTS: self.checkpoint_table, LEDGER: self.ledger_table}

    def has_log(self, entity: Entity) -> bool:
        return self.log_table(entity).exists()

    def log(self, entity: Entity) -> DataFrame:
        return self.log_table(entity).read()

    def checkpoints(self) -> DataFrame:
        return self.checkpoint_table.read()

    def ledger(self) -> DataFrame:
        return self.ledger_table.read()
