"""Read and write the marts as warehouse tables."""

from pyspark.sql import DataFrame

from hemicycle.operators.schemas import enforce_schema
from hemicycle.plans.models import Models
from hemicycle.plans.schemas import MARTS
from hemicycle.session import run_concurrently
from hemicycle.sources.tables import Table
from hemicycle.sources.warehouse import Warehouse


def mart_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(f"marts/{name}", MARTS[name])


def write_marts(warehouse: Warehouse, models: Models) -> dict[str, int]:
    """Overwrite all five marts and return their sizes in bytes.

    Nothing is written if any mart does not match its declared schema.
    """
    marts = {
        name: enforce_schema(models[name], schema) for name, schema in MARTS.items()
    }
    sizes = run_concurrently(
        warehouse.spark,
        lambda name: mart_table(warehouse, name).replace(marts[name]),
        MARTS,
    )
    return dict(zip(MARTS, sizes))


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the marts written by the latest build."""
    tables = {name: mart_table(warehouse, name) for name in MARTS}
    missing = [name for name, table in tables.items() if not table.exists()]
    if missing:
        raise FileNotFoundError(
            f"not built yet in {warehouse.root}: {', '.join(missing)}"
        )
    return {name: table.read() for name, table in tables.items()}
