"""The daily pipeline. Every stage is idempotent, so an interrupted run can simply be retried."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.text import recode
from hemicycle.ingest.journal import over_budget
from hemicycle.ingest.loader import ChangeLoad, Refused
from hemicycle.ingest.monitoring import get_load_status
from hemicycle.ingest.renewal import renew_raw_tables
from hemicycle.jobs.build import build_warehouse
from hemicycle.report.document import write_report
from hemicycle.settings import Settings
from hemicycle.sources.warehouse import Warehouse

RUN_SUMMARY_SCHEMA = """
    run_at timestamp, entity string, mode string, refusal string, stopped boolean,
    rows_loaded bigint, raw_rows bigint, checkpoint_token bigint, last_run_at timestamp,
    age_days bigint, state string, renewed boolean, over_budget boolean, build_ok boolean,
    beyond_gap bigint, gap_after bigint, gap_through bigint"""

NEEDS_ATTENTION = (
    "mode = 'refused' OR stopped OR beyond_gap > 0 OR over_budget OR NOT build_ok"
)


def run_daily(
    warehouse: Warehouse,
    pages: DataFrame,
    settings: Settings,
    report_folder: str | None = None,
) -> DataFrame:
    """Load changes, renew old tables, rebuild the marts and write the report.

    A refused load, a feed interruption or gap, an exceeded storage budget and failed checks do
    not abort the run. They are reported in the run summary (one row per entity), which is
    persisted and returned.
    """
    load = ChangeLoad(warehouse, pages, settings)
    with suppress(Refused):
        load.run()
    renewal = renew_raw_tables(warehouse, settings)
    is_over_budget = over_budget(warehouse.ledger(), settings.storage_limit)
    build_ok = False
    # Building with a missing log would publish incomplete marts.
    if all(map(warehouse.has_log, load.entities)):
        build = build_warehouse(warehouse, settings)
        write_report(
            build.models,
            report_folder or f"{warehouse.root}/report",
            settings.min_shared,
        )
        build_ok = build.ok

    load_stats = load.summary().select("entity", "mode", "stopped", "rows_loaded")
    load_stats = load_stats.join(load.gaps(), "entity", "left").fillna(
        0, ["beyond_gap"]
    )
    run_cols = {
        "run_at": F.lit(settings.now),
        "refusal": recode("entity", load.refusals).cast("string"),
        "renewed": F.lit(renewal.renewed),
        "over_budget": F.lit(is_over_budget),
        "build_ok": F.lit(build_ok),
    }
    rows = (
        get_load_status(warehouse, settings.now)
        .join(load_stats, "entity")
        .withColumns(run_cols)
    )
    summary = warehouse.table("results/run_summary", RUN_SUMMARY_SCHEMA)
    summary.replace(rows.coalesce(1))
    return summary.read()
