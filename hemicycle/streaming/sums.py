"""Running totals maintained by appending signed deltas from each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.sources.bucketed import BucketedTable


class RunningSums:
    """Sums of `measures` grouped by all other columns, and bucketed by `keys`, a subset of those.

    A group is dropped from the totals when its first measure sums to 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        measures: Sequence[str],
    ) -> None:
        self.table = BucketedTable(spark, path, schema, keys)
        self.amounts = measures

    def add(self, deltas: DataFrame, label: str) -> None:
        """Append signed deltas, using `label` as the idempotency key."""
        self.table.append(sum_amounts(deltas, self.amounts), label)

    def totals(self, of: DataFrame | None = None) -> DataFrame:
        """Return the totals, optionally restricted to the keys in `of`."""
        deltas = self.table.read() if of is None else self.table.rows_of(of)
        return sum_amounts(deltas, self.amounts).filter(F.col(self.amounts[0]) != 0)

    def rewrite(self) -> None:
        """Compact the table by replacing the accumulated deltas with their totals."""
        self.table.replace(self.totals())


def sum_amounts(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures`, grouping by all other columns."""
    group_columns = [name for name in df.columns if name not in measures]
    return df.groupBy(group_columns).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
