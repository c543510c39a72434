"""Timestamp, local date and calendar helpers, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Captures year, month, day, hour, minute, second, microseconds and offset. The last branch
# matches any other text and captures nothing.
_ISO_8601 = (
    r"(?s)\A(?:(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d{1,6})\d*)?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?)?|.*)\z"
)
# A complete local or UTC timestamp, which Spark can cast without normalization.
_CANONICAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?Z?\z"


def parse_timestamp(text: ColumnOrName, zone: str) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null for any other input.

    Precision is truncated to microseconds. A time without an offset is interpreted in `zone`, and
    a date without a time as local midnight. In a DST gap or overlap, the offset before the
    transition applies.
    """
    text = as_column(text)
    normalized = F.regexp_replace(text, _ISO_8601, "$1-$2-$3T$4:$5:$6.$7 $8")
    with_time = F.regexp_replace(normalized, "(?<=[T:])(?=[:.])", "00")
    return (
        F.when(
            ~text.rlike(_CANONICAL_TIMESTAMP_PATTERN),
            F.regexp_replace(with_time, " $", f" {zone}"),
        )
        .when(text.endswith("Z"), text)
        .otherwise(F.concat(text, F.lit(f" {zone}")))
        .try_cast("timestamp")
    )


def local_date(timestamp: ColumnOrName, zone: str) -> Column:
    """Return the calendar date of a timestamp in `zone`."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    return F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month in UTC."""
    return F.trunc(local_date(timestamp, "UTC"), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` precedes `start`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one `date_day` row per day from `start_date` to `end_date`, inclusive."""
    days = spark.range(0, max((end_date - start_date).days + 1, 0), numPartitions=1)
    return days.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_day")
    )


def calendar_fields(day: ColumnOrName) -> dict[str, Column]:
    """Return columns for the year, month, ISO 8601 week date (Monday is 1) and weekend flag."""
    weekday = F.weekday(day) + 1
    return {
        "year": F.year(day).cast("bigint"),
        "month": F.month(day).cast("bigint"),
        "iso_year": F.extract(F.lit("YEAROFWEEK"), day).cast("bigint"),
        "iso_week": F.weekofyear(day).cast("bigint"),
        "iso_day_of_week": weekday.cast("bigint"),
        "is_weekend": weekday >= 6,
    }
