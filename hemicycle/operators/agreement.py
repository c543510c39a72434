"""Pairwise agreement counts between voters.

Votes are pre-aggregated before the shuffle, so an item has at most two rows per voter regardless
of its vote count. Small sets of voters, such as parties, are then paired item by item. For large
sets, each voter's votes on 64 items are packed into one bitmask per side, so two voters can be
compared on 64 items at once with a bitwise AND and a popcount.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.sources.scratch import materialize

WORD_BITS = 64
ITEMS_PER_BLOCK = 32 * WORD_BITS


def count_stances(
    votes_df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    voter_col: str,
    weight: str = "1",
) -> DataFrame:
    """Count votes per group, `item`, `voter` and side (`in_favour`) into a `weight` column.

    Only `for` and `against` votes with a non-null voter are included, each weighted by `weight`.
    """
    stance_cols = map(
        F.expr,
        (f"{item_col} AS item", f"{voter_col} AS voter", "vote = 'for' AS in_favour"),
    )
    valid_df = votes_df.filter(
        f"vote IN ('for', 'against') AND {voter_col} IS NOT NULL"
    )
    return valid_df.groupBy(*group_cols, *stance_cols).agg(
        F.expr(f"sum({weight}) AS weight")
    )


def pair_counts_by_item(stances_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count same-item vote pairs (`both`) and agreements (`same`) per group and voters `a` < `b`.

    `stances_df` has the output schema of `count_stances`. Pairs with no shared item are omitted.
    """
    stance_list = F.collect_list(F.struct("voter", "in_favour", "weight")).alias(
        "stances"
    )
    pairs_df = (
        stances_df.groupBy(*group_cols, "item")
        .agg(stance_list)
        .withColumn("one", F.explode_outer("stances"))
        .withColumn("other", F.explode_outer("stances"))
        .filter("one.voter < other.voter")
    )
    return pairs_df.groupBy(
        *group_cols, F.expr("one.voter AS a"), F.expr("other.voter AS b")
    ).agg(
        F.expr("sum(one.weight * other.weight)").alias("both"),
        F.expr(
            "sum(if(one.in_favour = other.in_favour, one.weight * other.weight, 0)) AS same"
        ),
    )


def pair_counts(
    stances_df: DataFrame, group_cols: Sequence[str], *, diagonal: bool = False
) -> DataFrame:
    """Compute `pair_counts_by_item` with bitmasks, for many voters. `diagonal` adds self-pairs."""
    bitmasks_df = _pack_bitmasks(stances_df, group_cols)
    left_df = bitmasks_df.toDF("tile", "a", "a_weight", "a_for", "a_against")
    right_df = bitmasks_df.toDF("tile", "b", "b_weight", "b_for", "b_against")
    pairs_df = (
        left_df.join(right_df, "tile")
        .filter("a <= b" if diagonal else "a < b")
        .selectExpr(
            *(f"tile.{name}" for name in group_cols),
            "a",
            "b",
            "a_weight * b_weight AS weight",
            "bit_count(a_for & b_for) + bit_count(a_against & b_against) AS alike",
            "bit_count(a_for & b_against) + bit_count(a_against & b_for) AS opposed",
        )
    )
    return (
        pairs_df.filter("alike + opposed > 0")
        .groupBy(*group_cols, "a", "b")
        .agg(
            F.expr("sum(weight * (alike + opposed))").alias("both"),
            F.expr("sum(weight * alike)").alias("same"),
        )
    )


def _pack_bitmasks(stances_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pack stances into for and against bitmasks per 64-item tile, voter and weight."""
    # Rank items within hash buckets (`lane`) so that even one large group spreads over all tasks.
    # The bucket count scales with the item count, keeping bitmasks dense at any cluster size.
    stances_df = materialize(
        stances_df.select(*group_cols, "item", "voter", "in_favour", "weight")
    )
    num_buckets = (
        stances_df.agg(F.approx_count_distinct("item")).first()[0] // ITEMS_PER_BLOCK
        + 1
    )
    parallelism = stances_df.sparkSession.sparkContext.defaultParallelism
    indexed_df = (
        stances_df.withColumn(
            "lane", F.xxhash64(*group_cols, F.pmod(F.xxhash64("item"), num_buckets))
        )
        .withColumn(
            "slot", F.dense_rank().over(Window.partitionBy("lane").orderBy("item")) - 1
        )
        .selectExpr(
            "*", f"slot DIV {WORD_BITS} AS word", f"1L << (slot % {WORD_BITS}) AS bit"
        )
    )
    return (
        indexed_df.groupBy(*group_cols, "lane", "word", "voter", "weight")
        .agg(
            F.expr("bit_or(if(in_favour, bit, 0L)) AS for_bits"),
            F.expr("bit_or(if(in_favour, 0L, bit)) AS against_bits"),
        )
        .withColumn("tile", F.struct("lane", "word", *group_cols))
        .select("tile", "voter", "weight", "for_bits", "against_bits")
        # Bitmasks are small but costly to compare, so AQE must not coalesce their partitions.
        .repartition(max(num_buckets, parallelism), "tile")
    )
