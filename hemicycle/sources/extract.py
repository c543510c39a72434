"""Read-only access to a raw extract: change logs, the load journal and fetched API pages."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hemicycle.entities import ENTITIES, LOG_COLUMNS, Entity
from hemicycle.operators.joins import union_all
from hemicycle.sources.files import Location
from hemicycle.sources.pages import read_pages

CHECKPOINT_SCHEMA = "entity string, resume_token bigint, mode string, batch_id string, recorded_at timestamp"
LEDGER_SCHEMA = (
    "recorded_at timestamp, step string, table_name string, bytes_written bigint"
)

LogReader = Callable[[Entity], DataFrame]


class Extract:
    """A directory with one `<log>.parquet` per entity, `load_journal.parquet` and API pages.

    Each dataset may be a file or a directory, and is read with an explicit schema. Pages are stored
    in `api_pages.parquet`, or under `api_pages/` as raw XML and JSON response files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has_log(self, entity: Entity) -> bool:
        return Location(self.spark, self._path(entity.table)).exists()

    def log(self, entity: Entity) -> DataFrame:
        return self.spark.read.schema(entity.schema).parquet(self._path(entity.table))

    def checkpoints(self) -> DataFrame:
        return self._journal("checkpoint", CHECKPOINT_SCHEMA)

    def ledger(self) -> DataFrame:
        return self._journal("ledger", LEDGER_SCHEMA)

    def pages(self) -> DataFrame:
        response_dir = f"{self.folder}/api_pages"
        has_response_dir = Location(self.spark, response_dir).exists()
        return read_pages(
            self.spark, response_dir if has_response_dir else self._path("api_pages")
        )

    def _journal(self, kind: str, schema: str) -> DataFrame:
        reader = self.spark.read.schema(f"kind string, {schema}")
        return (
            reader.parquet(self._path("load_journal"))
            .filter(f"kind = '{kind}'")
            .drop("kind")
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def union_logs(read_log: LogReader, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Union the change logs on their common columns, tagging each row with its `entity`."""
    return union_all(
        read_log(entity).selectExpr(f"'{entity.name}' AS entity", *LOG_COLUMNS)
        for entity in entities
    )
