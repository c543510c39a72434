"""Sums and ratios. Rounding uses decimal arithmetic to avoid floating-point errors on ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemicycle.functions import ColumnOrName, as_column

_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def total(amount: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, min_denominator: int = 1
) -> Column:
    """Divide two counts, rounding half up to four decimal places.

    Return null if `denominator` is not positive or is below `min_denominator`.
    """
    numerator = as_column(numerator).cast(_INTEGER_DECIMAL_TYPE)
    denominator = as_column(denominator).cast(_INTEGER_DECIMAL_TYPE)
    basis_points = F.call_function(
        "div", numerator * 20_000 + denominator, denominator * 2
    )
    return F.when(denominator >= max(min_denominator, 1), basis_points / 10_000)


def bytes_to_megabytes(size_bytes: ColumnOrName) -> Column:
    """Convert bytes to MB (10^6 bytes), rounding half away from zero to one decimal place."""
    return F.round(
        as_column(size_bytes).cast(_INTEGER_DECIMAL_TYPE) / 1_000_000, 1
    ).cast("double")
