"""Format numbers and dates as English display labels, regardless of locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemicycle.functions import ColumnOrName, as_column

NO_VALUE = "–"


def term_label(term_id: ColumnOrName) -> Column:
    """Format a parliamentary term, e.g. `2025 term`."""
    return F.concat(as_column(term_id).cast("string"), F.lit(" term"))


def month_label(day: ColumnOrName) -> Column:
    """Format a date as month and year, e.g. `Sep 2026`."""
    return F.date_format(day, "MMM yyyy")


def day_label(day: ColumnOrName) -> Column:
    """Format a date, e.g. `4 Sep 2026`."""
    return F.date_format(day, "d MMM yyyy")


def count_label(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. `1,234`."""
    return F.format_number(count, 0)


def percent_label(share: ColumnOrName) -> Column:
    """Format a ratio as a whole percentage, rounded half to even, or as a dash if it is null."""
    percent = F.bround(as_column(share).cast("decimal(18,12)") * 100, 0)
    return F.coalesce(F.concat(percent.cast("string"), F.lit("%")), F.lit(NO_VALUE))
