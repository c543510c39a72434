"""Join and union helpers."""

import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.sources.scratch import materialize


def skew_join_key(keys: Sequence[str], dimension_df: DataFrame) -> Column:
    """Build an extra join key that lets adaptive query execution (AQE) split skewed partitions.

    Spark optimizes a skewed join only when both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. Deduplicating the dimension on its key just before the
    join, or grouping or joining on that key afterwards, would disable the optimization. Adding
    this hash to the join keys gives each join its own partitioning.
    """
    return F.xxhash64(F.lit(zlib.crc32(" ".join(dimension_df.columns).encode())), *keys)


def lookup_join(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a dimension with few rows per key.

    Spark broadcasts the dimension if it is small at runtime, and otherwise splits skewed partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = skew_join_key(keys, dimension_df).alias("_key_hash")
    return (
        facts_df.select("*", key_hash)
        .join(dimension_df.select("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df`, to select a small subset of a large table.

    The keys are materialized first, so Spark knows their actual size before shuffling `df`.
    """
    return lookup_join(
        df, materialize(keys_df.distinct()), keys_df.columns, "left_semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # A balanced tree keeps the plan shallow; a linear chain would be re-analysed at every union.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))
