"""Derive current state, point-in-time state and history from an append-only change log.

A log has one row per delivery of a record version. A record's rows are ordered by
`source_updated`, then `resume_token`, then `loaded_at`, with nulls lowest. The feed therefore takes
precedence over a snapshot of the same version, and a late-arriving older version never replaces a
newer one. A `deleted` row is a tombstone: it is ordered like any other row, and its record is
excluded while it is the latest.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.functions.times import local_date
from hemicycle.operators.joins import filter_by_keys
from hemicycle.operators.repeats import split_unique_rows
from hemicycle.operators.sequences import HOT_KEY_ROWS, number_and_peek, split_by_heat

VERSION_ORDER = ("source_updated", "resume_token", "loaded_at")


def version_rank(struct_col: str | None = None) -> Column:
    """Build the version sort key from top-level columns, or from the fields of `struct_col`."""
    return F.struct(
        *(f"{struct_col}.{name}" if struct_col else name for name in VERSION_ORDER)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_rows(log_df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest row for each record, including tombstones."""
    return first_per_key(
        log_df, keys, [F.desc_nulls_last(name) for name in VERSION_ORDER]
    )


def current_rows(
    log_df: DataFrame, keys: Sequence[str] = ("id",), *, rarely_revised: bool = False
) -> DataFrame:
    """Return the latest row for each record, excluding deleted records.

    Apply non-key filters to the result, as filtering the log first would surface stale versions.
    With `rarely_revised`, the log is scanned three times, but single-row records are not shuffled.
    """
    if rarely_revised:
        unique_df, candidates_df = split_unique_rows(log_df, keys)
        return unique_df.unionByName(latest_rows(candidates_df, keys)).filter(
            "NOT deleted"
        )
    return latest_rows(log_df, keys).filter("NOT deleted")


def rows_as_of(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows that were current in the source system at `as_of`."""
    source_updated = F.col("source_updated")
    return current_rows(
        log_df.filter(source_updated.isNull() | (source_updated <= F.lit(as_of)))
    )


def filter_loaded_before(log_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the log rows loaded into the warehouse strictly before `cutoff`."""
    return log_df.filter(F.col("loaded_at") < F.lit(cutoff))


def log_rows_for_records(log_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return all log rows whose `id` appears in `records_df`."""
    return filter_by_keys(log_df, records_df.select("id"))


def deduplicate_versions(log_df: DataFrame) -> DataFrame:
    """Keep the latest row for each version, with its delivery count as `copies`."""
    value_cols = [
        name for name in log_df.columns if name not in ("id", "source_updated")
    ]
    versions_df = log_df.groupBy("id", "source_updated").agg(
        F.max_by(F.struct(*value_cols), version_rank()).alias("kept"),
        F.count("*").alias("copies"),
    )
    return versions_df.select("*", "kept.*").select(*log_df.columns, "copies")


def version_history(
    log_df: DataFrame, columns: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history: each non-deleted version with its half-open validity period.

    `version_no` also counts tombstones. `ended_by` is `update`, `delete` or, for a current
    row, null.
    """

    def sequence_versions(df: DataFrame, is_hot: bool) -> DataFrame:
        versions_df = latest_rows(df, ("id", "source_updated"))
        versions_df = versions_df.select("id", "source_updated", "deleted", *columns)
        lead_cols = ["source_updated", "deleted"]
        return number_and_peek(versions_df, ["id"], "source_updated", lead_cols, is_hot)

    sequenced_df = split_by_heat(log_df, ["id"], sequence_versions, hot_key_rows)
    return sequenced_df.filter("NOT deleted").selectExpr(
        "id",
        "position AS version_no",
        "source_updated AS recorded_from",
        "next.source_updated AS recorded_until",
        "CASE next.deleted WHEN true THEN 'delete' WHEN false THEN 'update' END AS ended_by",
        *columns,
    )


def daily_versions(log_df: DataFrame, timezone: str) -> DataFrame:
    """Return each record's end-of-day versions, with the local date range in which each was current.

    `known_from` and `known_until` are inclusive, and null when unbounded. Records are deduplicated
    to one row per day first, so the date range bounds the window size.
    """
    dated_df = log_df.withColumn("known_from", local_date("source_updated", timezone))
    next_change = F.lead("known_from").over(
        Window.partitionBy("id").orderBy("known_from")
    )
    return (
        latest_rows(dated_df, ("id", "known_from"))
        .withColumn("known_until", F.date_sub(next_change, 1))
        .filter("NOT deleted")
    )


def net_changes(
    log_df: DataFrame, columns: Sequence[str], since: datetime
) -> DataFrame:
    """Return the net inserts, deletes and updates to `columns` from loads at or after `since`."""
    row = F.struct("deleted", "source_updated", *columns)
    states_df = log_df.groupBy("id").agg(
        _latest_row_where(row, F.col("loaded_at") < F.lit(since)).alias("old"),
        F.max_by(row, version_rank()).alias("new"),
    )
    active_states_df = states_df.selectExpr(
        "id", "if(old.deleted, NULL, old) AS old", "if(new.deleted, NULL, new) AS new"
    )
    has_old = F.isnotnull("old")
    has_new = F.isnotnull("new")
    changed_cols = F.when(
        has_old & has_new, _differing_fields("old", "new", columns)
    ).otherwise(F.array())
    change_type = (
        F.when(has_new & ~has_old, "insert")
        .when(has_old & ~has_new, "delete")
        .when(F.size("changed_columns") > 0, "update")
    )
    return (
        active_states_df.withColumn("changed_columns", changed_cols)
        .select(
            "id",
            change_type.alias("change"),
            "changed_columns",
            F.col("old.source_updated").alias("old_updated"),
            F.col("new.source_updated").alias("new_updated"),
        )
        .filter("change IS NOT NULL")
    )


def origin_mismatches(log_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per version and column where the snapshot and feed values differ."""
    compared_cols = ["deleted", *columns]
    row = F.struct("resume_token", *compared_cols)
    versions_df = log_df.groupBy("id", "source_updated").agg(
        _latest_row_where(row, F.expr("origin = 'snapshot'")).alias("snapshot"),
        _latest_row_where(row, F.expr("origin = 'feed'")).alias("feed"),
    )
    return versions_df.filter("snapshot IS NOT NULL AND feed IS NOT NULL").select(
        "id",
        "source_updated",
        F.explode(_differing_fields("snapshot", "feed", compared_cols)).alias(
            "column_name"
        ),
        "feed.resume_token",
    )


def _latest_row_where(row: Column, condition: Column) -> Column:
    return F.max_by(row, F.when(condition, version_rank()))


def _differing_fields(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return the sorted names of fields that differ between two structs, using null-safe equality."""
    comparisons = [
        f"if({left}.{name} <=> {right}.{name}, NULL, '{name}')"
        for name in sorted(columns)
    ]
    return F.array_compact(F.expr(f"array({', '.join(comparisons)})"))
