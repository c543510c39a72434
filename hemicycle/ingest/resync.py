"""Reload a snapshot into an existing warehouse to detect and repair drift from the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.entities import ENTITIES, Entity
from hemicycle.ingest.landing import cast_entity_records
from hemicycle.ingest.loader import bootstrap
from hemicycle.operators.joins import union_all
from hemicycle.operators.versions import (
    VERSION_ORDER,
    first_per_key,
    latest_rows,
    version_rank,
)
from hemicycle.settings import Settings
from hemicycle.sources.warehouse import Warehouse

_DRIFT_STATUS_SQL = """
    CASE WHEN stored IS NULL THEN 'unseen'
    WHEN struct(stored.source_updated) < struct(item.source_updated) THEN 'behind'
    WHEN struct(stored.source_updated) > struct(item.source_updated) THEN 'ahead'
    WHEN size(differing_columns) > 0 THEN 'conflict' ELSE 'equal' END"""


def resync(
    warehouse: Warehouse,
    pages: DataFrame,
    settings: Settings,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Append the snapshot to the logs and compare each record with its previously stored version.

    `finding` describes the log relative to the snapshot: `unseen` (record missing), `behind`,
    `ahead`, `conflict` (same version, different content) or `equal`. Records absent from the
    snapshot are left unchanged.
    """
    previous_logs = {entity: warehouse.log(entity) for entity in entities}
    records = bootstrap(warehouse, pages, settings, entities, force=True)
    records = records.withColumn("loaded_at", F.lit(settings.now))
    return union_all(
        _detect_drift(
            e, cast_entity_records(records, e, settings.zone), previous_logs[e]
        )
        for e in entities
    )


def _detect_drift(entity: Entity, snapshot: DataFrame, log: DataFrame) -> DataFrame:
    compare_cols = sorted(["deleted", *entity.columns])
    row = F.struct(*VERSION_ORDER, *compare_cols)
    latest_first = [F.desc(name) for name in ("source_updated", "page_id", "entry_no")]
    diff_exprs = (
        F.expr(f"if(item.{name} <=> stored.{name}, NULL, '{name}')")
        for name in compare_cols
    )
    is_new = F.isnull("stored")
    return (
        first_per_key(snapshot, ["id"], latest_first)
        .select("id", row.alias("item"))
        .join(latest_rows(log).select("id", row.alias("stored")), "id", "left")
        .withColumn(
            "differing_columns",
            F.when(is_new, F.array()).otherwise(F.array_compact(F.array(*diff_exprs))),
        )
        .select(
            F.lit(entity.name).alias("entity"),
            "id",
            F.col("item.source_updated").alias("snapshot_updated"),
            F.col("stored.source_updated").alias("log_updated"),
            F.expr(_DRIFT_STATUS_SQL).alias("finding"),
            "differing_columns",
            (is_new | (version_rank("item") > version_rank("stored"))).alias(
                "snapshot_wins"
            ),
        )
    )
