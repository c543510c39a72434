"""Schema validation for DataFrames."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaDifference(NamedTuple):
    column_name: str
    problem: str
    expected_type: str | None
    actual_type: str | None


class SchemaMismatch(ValueError):
    """Raised when a DataFrame does not match its declared schema."""

    def __init__(self, differences: list[SchemaDifference]) -> None:
        super().__init__(
            "; ".join(f"{d.column_name}: {d.problem}" for d in differences)
        )
        self.differences = differences


def schema_differences(df: DataFrame, schema: str) -> list[SchemaDifference]:
    """List missing columns, extra columns and type mismatches, ignoring order and nullability."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual_types = dict(df.dtypes)
    differences = []
    for name in expected_types | actual_types:
        expected = expected_types.get(name)
        actual = actual_types.get(name)
        if expected != actual:
            problem = (
                "missing" if not actual else "extra" if not expected else "wrong_type"
            )
            differences.append(SchemaDifference(name, problem, expected, actual))
    return differences


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Validate `df` against `schema` and reorder its columns. None are cast, dropped or added."""
    differences = schema_differences(df, schema)
    if differences:
        raise SchemaMismatch(differences)
    columns = StructType.fromDDL(schema).names
    return df if df.columns == columns else df.select(*columns)
