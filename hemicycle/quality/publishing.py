"""Publish a model only if it matches its declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hemicycle.operators.schemas import SchemaMismatch
from hemicycle.sources.literals import literal_table
from hemicycle.sources.tables import Table

DIFFERENCE_SCHEMA = "candidate string, column_name string, problem string, expected_type string, actual_type string"


def validate_and_publish(
    table: Table, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Try to overwrite the table with each candidate in order.

    A candidate that does not match the table's schema is rejected and leaves the table unchanged.
    Returns the schema differences of all rejected candidates.
    """
    differences = []
    for name, df in candidates.items():
        try:
            table.replace(df)
        except SchemaMismatch as exc:
            differences += [(name, *difference) for difference in exc.differences]
    return literal_table(table.spark, differences, DIFFERENCE_SCHEMA)
