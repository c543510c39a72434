"""Parliamentary term and date dimensions."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.times import calendar_fields, date_spine
from hemicycle.settings import Settings
from hemicycle.sources.literals import literal_table


class Term(NamedTuple):
    term_id: int
    election_date: date
    installed_on: date
    ended_on: date | None


TERM_SCHEMA = "term_id bigint, election_date date, installed_on date, ended_on date"

# Each term runs from its installation date through the day before the next term starts.
TERMS = (
    Term(2021, date(2021, 3, 17), date(2021, 3, 31), date(2023, 12, 5)),
    Term(2023, date(2023, 11, 22), date(2023, 12, 6), date(2025, 11, 11)),
    Term(2025, date(2025, 10, 29), date(2025, 11, 12), None),
)


def term_id_for_day(date_col: str) -> Column:
    """Map `date_col` to its `term_id`, or null for dates before the first term."""
    when_clauses = (
        f"WHEN {date_col} >= DATE '{term.installed_on}'"
        + (f" AND {date_col} <= DATE '{term.ended_on}'" if term.ended_on else "")
        + f" THEN {term.term_id}L"
        for term in TERMS
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def filter_to_calendar(df: DataFrame, date_col: str, settings: Settings) -> DataFrame:
    """Keep rows whose `date_col` is in `dim_date`, and add `term_id` and `month_start`.

    This is equivalent to an inner join to `dim_date`, but Spark can push the filter down to the
    sittings. A month can span two terms, so the term is derived from the date.
    """
    in_range = f"{date_col} BETWEEN DATE '{settings.scope_start}' AND DATE '{settings.calendar_end}'"
    return df.filter(in_range).withColumns(
        {
            "term_id": term_id_for_day(date_col),
            "month_start": F.trunc(date_col, "month"),
        }
    )


def dim_term(spark: SparkSession) -> DataFrame:
    """Build the term dimension, with one row per parliamentary term."""
    return literal_table(spark, TERMS, TERM_SCHEMA)


def dim_date(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the date dimension, with one row per day from `scope_start` to a year ahead."""
    dates_df = date_spine(spark, settings.scope_start, settings.calendar_end)
    return dates_df.withColumns(
        {**calendar_fields("date_day"), "term_id": term_id_for_day("date_day")}
    )
