"""Duplicate detection for mostly unique keys, without shuffling rows known to be unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum size of the broadcast bitmap in 64-bit words, regardless of the number of duplicate keys.
MARK_WORDS = 2**20


def split_unique_rows(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique key and candidate duplicates.

    Only key hashes are shuffled, and each duplicate hash sets a bit in a bitmap. A unique key that
    collides with a set bit becomes a candidate, so false positives affect performance but not
    correctness. Null is treated as a regular key value. `df` is scanned more than once.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    word_index = F.expr(f"pmod(shiftright(_hash, 6), {MARK_WORDS}) AS _word")
    bit_mask = "shiftleft(1L, int(_hash & 63))"
    duplicate_hashes_df = hashed_df.groupBy("_hash").count().filter("count > 1")
    bitmap_df = duplicate_hashes_df.groupBy(word_index).agg(
        F.expr(f"bit_or({bit_mask}) AS _marks")
    )
    joined_df = hashed_df.select("*", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_candidate = F.expr(f"(coalesce(_marks, 0) & {bit_mask}) != 0")
    return joined_df.filter(~is_candidate).select(df.columns), joined_df.filter(
        is_candidate
    ).select(df.columns)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their exact `count`."""
    _, candidates_df = split_unique_rows(df.select(*keys), keys)
    return candidates_df.groupBy(*keys).count().filter("count > 1")
