"""Helpers for exact table comparisons that ignore row order."""

from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hemicycle.plain_sql import statement
from hemicycle.session import run_concurrently

Rows = DataFrame | pa.Table | list[dict]


def records(rows: Rows) -> list[dict]:
    """Convert rows to dictionaries with timezone-aware timestamps."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def sorted_tuples(rows: Rows, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    values = [tuple(row[name] for name in columns or row) for row in records(rows)]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def select_columns(rows: Iterable[dict], columns: Iterable[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def run_on_extracts(
    spark: SparkSession, query: Callable, *folders: str
) -> dict[str, pa.Table]:
    """Run the query on each extract and return the results keyed by folder."""
    results = run_concurrently(
        spark, lambda folder: query(spark, folder).toArrow(), folders
    )
    return dict(zip(folders, results))


def run_sql(folder: str, sql: str, loaded_before: str | None = None) -> pa.Table:
    """Run SQL on an extract in DuckDB, optionally limiting logs to rows loaded before a date."""
    # Run single-threaded so that the expected rows are deterministic.
    with duckdb.connect(config={"threads": 1}) as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for file in Path(folder).glob("*.parquet"):
            relation = conn.read_parquet(str(file))
            if loaded_before and "loaded_at" in relation.columns:
                relation = relation.filter(f"loaded_at < '{loaded_before}'")
            relation.create_view(file.stem)
        return pa.table(conn.sql(sql))


def expected_by_sql(
    folder: str, query_name: str, loaded_before: str | None = None
) -> pa.Table:
    return run_sql(folder, statement(query_name), loaded_before)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match, including duplicate counts, column names, column order and types."""
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, records(rows))) for rows in (actual, expected)
    )
    missing = list((expected_counts - actual_counts).elements())
    extra = list((actual_counts - expected_counts).elements())
    if missing or extra:
        raise AssertionError(
            f"{len(missing)} rows missing, like {sorted(missing, key=str)[:2]}\n"
            f"{len(extra)} rows too many, like {sorted(extra, key=str)[:2]}"
        )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return (
        value
        if value is None or isinstance(value, str)
        else (type(value).__name__, value)
    )
