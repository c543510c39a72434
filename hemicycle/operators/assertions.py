"""Column-level data quality checks: uniqueness, not null, accepted values and referential integrity.

Columns are specified as `table.column`. Each check reads a table once, regardless of how many of
its columns are checked, and all tables share the check's shuffles. Nulls fail only the not-null check.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join, union_all
from hemicycle.operators.repeats import find_duplicate_keys
from hemicycle.sources.literals import literal_table

CHECK_KEYS = ["model", "column_name"]
_CHECK_KEY_SCHEMA = "model string, column_name string"


class Tables(Protocol):
    def __getitem__(self, name: str, /) -> DataFrame: ...


def value_counts(tables: Tables, columns: Iterable[str]) -> DataFrame:
    """Count `occurrences` of each non-null `value`, cast to string, per `model` and `column_name`."""
    non_null_df = _unpivot_columns(tables, columns, "string").filter(
        "value IS NOT NULL"
    )
    return non_null_df.groupBy(*CHECK_KEYS, "value").agg(
        F.count("*").alias("occurrences")
    )


def duplicate_values(tables: Tables, columns: Iterable[str]) -> DataFrame:
    """Return the values that occur more than once in their column."""
    non_null_df = _unpivot_columns(tables, columns, "string").filter(
        "value IS NOT NULL"
    )
    return find_duplicate_keys(non_null_df, [*CHECK_KEYS, "value"]).withColumnRenamed(
        "count", "occurrences"
    )


def unaccepted_values(
    tables: Tables, accepted: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return the values that are not among their column's accepted values."""
    counts_df = value_counts(tables, accepted)
    accepted_rows = [
        (*column.split("."), value) for column in accepted for value in accepted[column]
    ]
    accepted_df = literal_table(
        counts_df.sparkSession, accepted_rows, f"{_CHECK_KEY_SCHEMA}, value string"
    )
    return counts_df.join(F.broadcast(accepted_df), accepted_df.columns, "left_anti")


def null_counts(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its row count (`rows_checked`) and null count (`failures`)."""
    flags_df = _unpivot_columns(tables, columns, "isnull")
    placeholders = [(*column.split("."), None) for column in columns]
    flags_df = flags_df.union(
        literal_table(
            flags_df.sparkSession, placeholders, f"{_CHECK_KEY_SCHEMA}, value boolean"
        )
    )
    return flags_df.groupBy(*CHECK_KEYS).agg(
        F.count("value").alias("rows_checked"), F.count_if("value").alias("failures")
    )


def null_cells(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value. Unlike `null_counts`, this allows predicate pushdown."""
    filtered_tables = {
        table: tables[table].filter(" OR ".join(f"{name} IS NULL" for name in names))
        for table, names in _group_columns_by_table(columns).items()
    }
    return (
        _unpivot_columns(filtered_tables, columns, "isnull")
        .filter("value")
        .drop("value")
    )


def orphan_counts(tables: Tables, foreign_keys: Mapping[str, str]) -> DataFrame:
    """Count orphan rows (`failures`) and distinct `missing_keys` for each foreign key column."""
    counts_df = value_counts(tables, foreign_keys)
    fk_rows = [(*column.split("."), parent) for column, parent in foreign_keys.items()]
    fk_df = literal_table(
        counts_df.sparkSession, fk_rows, f"{_CHECK_KEY_SCHEMA}, parent_key string"
    )
    parent_keys_df = union_all(
        tables[table].selectExpr(
            f"'{table}.{key}' AS parent_key", f"string({key}) AS value"
        )
        for table, keys in _group_columns_by_table(foreign_keys.values()).items()
        for key in keys
    )
    orphans_df = (
        counts_df.join(F.broadcast(fk_df), CHECK_KEYS)
        .join(parent_keys_df, ["value", "parent_key"], "left_anti")
        .unionByName(fk_df, allowMissingColumns=True)
    )
    parent_table = F.substring_index("parent_key", ".", 1).alias("parent")
    return orphans_df.groupBy(*CHECK_KEYS, parent_table).agg(
        F.expr("coalesce(sum(occurrences), 0) AS failures"),
        F.expr("count(value) AS missing_keys"),
    )


def null_rows(tables: Tables, column: str) -> DataFrame:
    """Return the rows that `null_counts` reports as failures for `column`."""
    table, name = column.split(".")
    return tables[table].filter(f"{name} IS NULL")


def orphan_rows(tables: Tables, column: str, parent: str) -> DataFrame:
    """Return the rows that `orphan_counts` reports as failures for `column`."""
    (table, name), (parent_table, key) = column.split("."), parent.split(".")
    child_df = tables[table].filter(f"{name} IS NOT NULL")
    parent_keys_df = tables[parent_table].selectExpr(f"{key} AS {name}")
    return lookup_join(child_df, parent_keys_df, name, "left_anti").select(
        *child_df.columns
    )


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `name` and row count (`rows`) of each table."""
    zero_counts_df = literal_table(
        spark, [(name, 0) for name in tables], "name string, rows int"
    )
    row_marker_dfs = (
        df.selectExpr(f"'{name}' AS name", "1 AS rows") for name, df in tables.items()
    )
    return (
        union_all([zero_counts_df, *row_marker_dfs])
        .groupBy("name")
        .agg(F.sum("rows").alias("rows"))
    )


def row_count_mismatch(df: DataFrame, expected: int = 1) -> DataFrame:
    """Return the `row_count` if it differs from `expected`, otherwise an empty DataFrame."""
    return df.selectExpr("count(*) AS row_count").filter(f"row_count != {expected}")


def _group_columns_by_table(columns: Iterable[str]) -> dict[str, list[str]]:
    columns_by_table: dict[str, list[str]] = {}
    for column in dict.fromkeys(columns):
        table, name = column.split(".")
        columns_by_table.setdefault(table, []).append(name)
    return columns_by_table


def _unpivot_columns(
    tables: Tables, columns: Iterable[str], sql_function: str
) -> DataFrame:
    """Unpivot `columns` to long format, applying `sql_function` to each to produce `value`."""

    def unpivot_table(table: str, names: list[str]) -> DataFrame:
        stack_args = ", ".join(f"'{name}', {sql_function}({name})" for name in names)
        stack_expr = f"stack({len(names)}, {stack_args}) AS (column_name, value)"
        return tables[table].selectExpr(f"'{table}' AS model", stack_expr)

    return union_all(
        unpivot_table(table, names)
        for table, names in _group_columns_by_table(columns).items()
    )
