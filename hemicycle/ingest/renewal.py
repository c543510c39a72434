"""Rewrite raw tables before the storage retention policy expires their oldest files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.ingest import journal
from hemicycle.session import run_concurrently
from hemicycle.settings import Settings
from hemicycle.sources.warehouse import Warehouse


class RenewalResult(NamedTuple):
    """Table ages before renewal and contents after it, excluding this job's ledger entries."""

    renewed: bool
    age_days: dict[str, int]
    rows: dict[str, DataFrame]


def renew_raw_tables(warehouse: Warehouse, settings: Settings) -> RenewalResult:
    """Rewrite all raw tables if any is at least `renew_after_days` old and the budget allows it.

    Tables are renewed together so that a checkpoint cannot outlive the rows it covers. Each
    rewrite also compacts daily appends into large files. Missing logs are not recreated.
    """
    tables = {
        name: table for name, table in warehouse.raw_tables().items() if table.exists()
    }
    ledger = warehouse.ledger()
    within_budget = not journal.over_budget(ledger, settings.storage_limit)
    raw_table_writes = ledger.filter(F.col("table_name").isin(list(tables)))
    ages = dict(journal.table_ages(raw_table_writes, settings.now).collect())
    should_renew = within_budget and any(
        age >= settings.renew_after_days for age in ages.values()
    )

    def rewrite_table(name: str) -> tuple[str, int]:
        return name, tables[name].replace(tables[name].read())

    sizes = dict(
        run_concurrently(warehouse.spark, rewrite_table, tables if should_renew else [])
    )
    rows = {name: table.read() for name, table in tables.items()}
    journal.record_writes(warehouse, journal.RENEWAL_STEP, sizes, settings.now)
    return RenewalResult(should_renew, ages, rows)
