"""Column expressions and DataFrame helpers shared across operators. None uses Python UDFs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.sources.scratch import materialize

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def row_key() -> Column:
    """Build a non-null join key shared only by rows with the same id and text."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64("text")
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias(
        "row_key"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def integers(values: Sequence[int]) -> Column:
    """Build a constant, non-empty array. Parsing one string is much faster than a literal per value."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def search_sorted_right(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending `bounds` that are at most `value`, using binary search."""
    bounds_array = integers(bounds)
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def add_global_rank(df: DataFrame, *sort_cols: str) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based `rank` by `sort_cols` and return the result and its row count.

    Tied rows must be interchangeable. They are distributed across tasks like any other rows, and
    only one count per partition is collected to the driver.
    """
    # Sort first so that partitioning is deterministic across task retries.
    tagged = df.sortWithinPartitions(*sort_cols).withColumn(
        "rank", F.monotonically_increasing_id()
    )
    sorted_df = tagged.repartitionByRange(*sort_cols, "rank").sortWithinPartitions(
        *sort_cols
    )
    indexed = materialize(sorted_df.withColumn("rank", F.monotonically_increasing_id()))
    partition_id = F.shiftright("rank", _ROW_INDEX_BITS)
    row_index = F.col("rank") % (1 << _ROW_INDEX_BITS)
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)
        ),
    ]
    return (
        indexed.withColumn(
            "rank", F.get(integers(offsets), partition_id.cast("int")) + row_index
        ),
        offsets[-1],
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each step's shuffle files once its result is materialized."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous)
