"""An incrementally maintained table of each record's latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.entities import Entity
from hemicycle.operators.versions import VERSION_ORDER, latest_rows, version_rank
from hemicycle.sources.bucketed import BucketedTable


class CurrentState:
    """The latest version of every record merged so far, with all or some of the entity's columns.

    Tombstones are retained so that a late-arriving older version cannot undo a deletion. Merges
    are idempotent, and the result does not depend on batch boundaries or order.

    The table is itself a change log of the applied rows, bucketed by id. A merge appends only its
    own changes, and neither a merge nor a read shuffles the stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        entity: Entity,
        columns: Sequence[str] | None = None,
    ) -> None:
        self.columns = ["id", "deleted", *VERSION_ORDER, *(columns or entity.columns)]
        schema = ", ".join(
            f"{name} {entity.log_columns[name]}" for name in self.columns
        )
        self.table = BucketedTable(spark, path, schema, ["id"])

    def rows(self, of: DataFrame | None = None) -> DataFrame:
        """Return the latest row per id, including tombstones, optionally only for ids in `of`."""
        return latest_rows(self.table.read() if of is None else self.table.rows_of(of))

    def live_rows(self) -> DataFrame:
        return self.rows().filter("NOT deleted").drop("deleted")

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return the `old` row, if any, and the `new` row for each record that `batch` changes."""
        incoming = latest_rows(batch).select("id", F.struct(*self.columns).alias("new"))
        existing = self.rows(of=batch).select(
            "id", F.struct(*self.columns).alias("old")
        )
        joined = self.table.aligned(incoming).join(existing.hint("merge"), "id", "left")
        is_newer = F.isnull("old") | (version_rank("new") > version_rank("old"))
        return joined.filter(is_newer).select("old", "new")

    def apply(self, changes: DataFrame, label: str | None = None) -> None:
        """Append only the new rows in `changes`. A failed write leaves the table unchanged."""
        self.table.append_aligned(changes.select("new.*"), label)

    def rewrite(self) -> None:
        """Compact the table by dropping superseded versions."""
        self.table.replace(self.rows())

    def merge(self, batch: DataFrame) -> None:
        """Apply the upserts and deletes in a batch of change log rows."""
        self.apply(self.changes(batch))
