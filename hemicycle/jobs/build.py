"""Full build: compute and persist marts and data quality results from the warehouse logs."""

import operator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from hemicycle.ingest.journal import BUILD_STEP, record_writes
from hemicycle.operators.assertions import row_counts
from hemicycle.operators.schemas import enforce_schema
from hemicycle.plans.models import Models
from hemicycle.plans.schemas import CORE, LAYERS, MARTS, STAGING
from hemicycle.plans.storage import write_marts, read_marts
from hemicycle.quality.suite import DETAILS, run_checks, summary_table
from hemicycle.session import run_concurrently
from hemicycle.settings import Settings
from hemicycle.sources.literals import literal_table
from hemicycle.sources.warehouse import Warehouse


class BuildResult(NamedTuple):
    """Models with persisted marts, check results, and whether the checks found no errors.

    `resolved` has the same rows as `models`, read from the build's materialized tables and
    without the free-text columns.
    """

    models: Models
    checks: DataFrame
    ok: bool
    resolved: Models


def build_warehouse(warehouse: Warehouse, settings: Settings) -> BuildResult:
    """Overwrite the marts, register all models as views, and run and store data quality checks.

    A schema mismatch aborts the build before any mart is written. Failed quality checks only
    mark the build as failed, because the data reflects what the source publishes.
    """
    missing = [
        entity.table for entity in STAGING.values() if not warehouse.has_log(entity)
    ]
    if missing:
        raise FileNotFoundError(f"cannot build without the logs {', '.join(missing)}")
    models, resolved = (
        Models(warehouse.spark, warehouse.log, settings) for _ in range(2)
    )

    def validate_and_register_views() -> None:
        for name, schema in CORE.items():
            enforce_schema(models[name], schema)
        models.offer_views(*STAGING, *CORE)

    steps = (validate_and_register_views, partial(resolved.compute_shared, DETAILS))
    run_concurrently(warehouse.spark, operator.call, steps)
    record_writes(warehouse, BUILD_STEP, write_marts(warehouse, resolved), settings.now)
    marts = read_marts(warehouse)
    models.use(marts).offer_views(*MARTS)
    checks = run_checks(resolved.use(marts))
    summary_table(warehouse).replace(checks.coalesce(1))
    return BuildResult(models, checks, checks.first().build_ok, resolved)


def build_model_inventory(models: Models) -> DataFrame:
    """List each model with its layer, whether it is persisted, and its row count."""
    metadata = [
        (name, layer, name in MARTS)
        for layer, names in LAYERS.items()
        for name in names
    ]
    counts = row_counts(models.spark, {name: models[name] for name, *_ in metadata})
    layers = literal_table(
        models.spark, metadata, "model string, layer string, stored boolean"
    )
    return layers.join(counts.toDF("model", "row_count"), "model")
