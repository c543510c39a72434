"""Operations on date intervals from `valid_from` through `valid_until`.

Both bounds are inclusive. A null end means open-ended; a null start, or an end before the start,
means empty. Windows run over at most one row per key and day, so the date range bounds their size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators.joins import skew_join_key

_OPEN_END = "DATE '+100000-01-01'"
_MAX_END_SQL = f"max(coalesce(valid_until, {_OPEN_END}))"


def contains_day(date_expr: str) -> Column:
    """Return a predicate that checks whether the interval contains `date_expr`."""
    return F.expr(
        f"valid_from <= {date_expr} AND (valid_until IS NULL OR {date_expr} <= valid_until)"
    )


def merge_intervals(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. `intervals` holds the number merged."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    previous_max_end = F.expr(_MAX_END_SQL).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _longest_per_start(intervals_df, keys)
        .withColumn("_after_gap", F.datediff("valid_from", previous_max_end) > 1)
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr(f"nullif({_MAX_END_SQL}, {_OPEN_END}) AS valid_until"),
            F.expr("sum(intervals) AS intervals"),
        )
        .drop("_run")
    )


def daily_counts(
    intervals_df: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Count active `intervals` per key and `day` in an inclusive date range, omitting zero counts."""
    start = F.greatest("valid_from", F.lit(start_date))
    end = F.least("valid_until", F.lit(end_date))
    in_range_df = intervals_df.filter(F.isnotnull("valid_from") & (start <= end))
    boundaries = F.array(start, F.date_add(end, 1))
    events_df = in_range_df.select(key, F.posexplode(boundaries).alias("is_end", "day"))
    window = Window.partitionBy(key).orderBy("day")
    running_counts_df = events_df.groupBy(key, "day").agg(
        F.sum(F.expr("sum(1 - 2 * is_end)")).over(window).alias("intervals"),
        F.lead("day").over(window).alias("next_step"),
    )
    days_expr = "explode(sequence(day, next_step - 1)) AS day"
    return running_counts_df.filter("intervals > 0").selectExpr(
        key, days_expr, "intervals"
    )


def flatten_intervals(intervals_df: DataFrame, key: str, *value_cols: str) -> DataFrame:
    """Split each key's intervals into disjoint segments, taking the minimum of each value column."""
    valid_df = _longest_per_start(
        intervals_df.filter(F.isnotnull(key)), [key, *value_cols]
    )
    boundaries_df = valid_df.selectExpr(
        key, "explode(array(valid_from, valid_until + 1)) AS _cut"
    )
    next_boundary = F.lead("_cut").over(Window.partitionBy(key).orderBy("_cut"))
    segments_df = (
        boundaries_df.dropna()
        .distinct()
        .withColumn("_last", F.date_sub(next_boundary, 1))
    )
    return (
        segments_df.join(valid_df, key)
        .filter(contains_day("_cut"))
        .groupBy(key, "_cut", "_last")
        .agg(*map(F.min, value_cols))
        .toDF(key, "valid_from", "valid_until", *value_cols)
    )


def interval_lookup(
    facts_df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    date_col: str,
    *value_cols: str,
) -> DataFrame:
    """Add `value_cols` to each fact with a point-in-time join on `key` and `date_col`.

    Each value is the minimum over the matching intervals, or null if none match. Overlaps are
    resolved first, so the facts need only one join, with no fan-out or re-aggregation.
    """
    segments_df = flatten_intervals(intervals_df, key, *value_cols).withColumnRenamed(
        key, "_key"
    )
    keys_match = (
        skew_join_key([key], segments_df) == skew_join_key(["_key"], segments_df)
    ) & F.expr(f"{key} = _key")
    return facts_df.join(
        segments_df, keys_match & contains_day(date_col), "left"
    ).select(*facts_df.columns, *value_cols)


def _longest_per_start(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the longest non-empty interval per key and start date, with the group size as `intervals`."""
    max_end = F.expr(f"nullif({_MAX_END_SQL}, {_OPEN_END}) AS valid_until")
    non_empty_df = intervals_df.filter(contains_day("valid_from"))
    return non_empty_df.groupBy(*keys, "valid_from").agg(
        max_end, F.count("*").alias("intervals")
    )
