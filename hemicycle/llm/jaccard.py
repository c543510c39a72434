"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

See Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013). Prefixes
under the first ordering form an inverted index that generates candidate pairs. Only candidates that
also share a prefix token under every other ordering are verified against their full sets.

Documents with identical sets map to one `node`. A `block` lists the nodes that share a prefix
token, and a node's `reach` in that block is the maximum set size it can match if no earlier token
is shared. Groups are found without enumerating all pairs: each node is first compared with its
block's hubs, and then only nodes that are still in different groups are paired.
"""

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.llm.frames import ROW_KEY_TYPE, freeing_shuffles, row_key
from hemicycle.llm.shingles import (
    FIRST_HOT_TOKEN,
    SHINGLES_PER_EXTRA_TOKEN,
    ShingleSets,
    compute_frequency_levels,
)
from hemicycle.llm.tasks import to_list_array, map_slices
from hemicycle.operators.components import connected_components
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.versions import first_per_key
from hemicycle.sources.scratch import materialize, materialized

SHINGLE_WIDTH = 5
MIN_SIMILARITY_PERCENT = 75
NUM_ORDERINGS = 3

_LENGTH_FILTER = "size <= other.reach AND other.size <= reach"


def find_similarity_groups(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    percent: int = MIN_SIMILARITY_PERCENT,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, its component's minimum id.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's set contains its distinct
    `width`-word shingles, or a single shingle if it has fewer words. Two rows match when their
    Jaccard similarity is at least `percent` percent. Null, empty and blank texts never match.

    Rows with duplicate ids are still compared by their own texts. Rows with a null id match as
    usual, but `component_id` is null only if the group has no other id. Other columns are ignored.
    """
    return _assign_groups(docs, width, percent, orders).selectExpr(
        "row_key.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    percent: int = MIN_SIMILARITY_PERCENT,
    orders: int = NUM_ORDERINGS,
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs underlying `find_similarity_groups`. Expensive if there are many.

    Rows with identical sets form an equivalence class, identified by its minimum id. The first
    DataFrame has each row's `doc_id` and `class_id`. The second has every matching pair of classes,
    `a` <= `b`, with its `similarity`. A row with no words forms its own class.
    """
    with _Join(docs, width, percent, orders) as join:
        members = materialize(join.indexed.select("row_key.doc_id", "node"))
        edges = materialize(join.links(_generate_cross_component_pairs(join.entries)))
    classes = members.groupBy("node").agg(F.min("doc_id").alias("class_id"))
    for side in ("a", "b"):
        edges = lookup_join(
            edges, classes.toDF(f"component_{side}", side), f"component_{side}"
        )
    members = lookup_join(members, classes, "node", "left")
    return (
        members.selectExpr("doc_id", "coalesce(class_id, doc_id) AS class_id"),
        edges.selectExpr(
            "if(a <= b, a, b) AS a", "if(a <= b, b, a) AS b", "similarity"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    percent: int = MIN_SIMILARITY_PERCENT,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Keep exactly one unmodified row per `find_similarity_groups` group, choosing the minimum id.

    Rows with no words are all kept, unless they duplicate both the id and the text of another row.
    """
    representative_keys = (
        _assign_groups(docs, width, percent, orders)
        .filter("row_key = first")
        .select("row_key")
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    content_hash = F.xxhash64(F.col("row").cast("string"))
    return _deduplicate_by_keys(
        keyed_docs, representative_keys.distinct(), content_hash
    ).select("row.*")


def _deduplicate_by_keys(df: DataFrame, keys: DataFrame, order_by: Column) -> DataFrame:
    """Keep one row per key in `keys`, also deduplicating before the one shuffle, which the join reuses."""
    return first_per_key(df, ["row_key"], [order_by]).join(keys, "row_key", "left_semi")


def _assign_groups(docs: DataFrame, width: int, percent: int, orders: int) -> DataFrame:
    """Return each row's `row_key`, `size` and `first`, the key of its group's representative row."""
    with _Join(docs, width, percent, orders) as join:
        hub_components = connected_components(
            join.links(_generate_hub_pairs(join.entries)).drop("similarity")
        )
        # Hubs have already been compared with every node in their block.
        non_hubs = join.entries.filter("NOT array_contains(hubs.node, node)").drop(
            "hubs"
        )
        non_hubs = join.store(_relabel_components(non_hubs, hub_components))
        non_hub_components = connected_components(
            join.links(_generate_cross_component_pairs(non_hubs)).drop("similarity")
        )

        members = join.indexed.selectExpr("row_key", "size", "node AS component")
        members = materialize(
            _relabel_components(
                _relabel_components(members, hub_components), non_hub_components
            )
        )
    id_nulls_last = F.struct(F.isnull("row_key.doc_id"), "row_key")
    representatives = members.groupBy("component").agg(
        F.min(id_nulls_last)["row_key"].alias("first")
    )
    grouped = lookup_join(members, representatives, "component", "left")
    return grouped.withColumn("first", F.coalesce("first", "row_key"))


class _Join:
    """Context manager that owns the materialized DataFrames of one similarity join."""

    def __init__(self, docs: DataFrame, width: int, percent: int, orders: int) -> None:
        if width < 1 or orders < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width and orders must be positive, and percent from 1 to 100"
            )
        self.width = width
        self.percent = percent
        self.further_orders = range(1, orders)
        self.texts = docs.select(row_key(), "text")

    def __enter__(self) -> "_Join":
        spark = self.texts.sparkSession
        with ExitStack() as self._open:
            self._open.enter_context(freeing_shuffles(spark))
            self.levels = spark.sparkContext.broadcast(
                compute_frequency_levels(self.texts, self.width)
            )
            self.indexed = self.store(self._indexed())
            blocks = self.store(_build_block_entries(self.indexed, self.percent))
            self.entries = self.store(
                _with_hubs(_filter_candidate_entries(blocks, self.percent))
            )
            self.profiles = self.store(self._profiles())
            self._open = self._open.pop_all()
        return self

    def __exit__(self, *_) -> None:
        self._open.close()

    def store(self, df: DataFrame) -> DataFrame:
        return self._open.enter_context(materialized(df))

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the components and similarity of pairs that pass the prefix filters and threshold."""
        # Both joins use the same projection of the profiles, so Spark reuses one shuffle.
        profile = F.struct(*self.profiles.columns[1:]).alias("profile")
        profiles = self.profiles.select("node", profile)
        for side in ("a", "b"):
            joined = lookup_join(
                pairs.withColumnRenamed(side, "node"), profiles, "node"
            )
            pairs = joined.withColumnsRenamed({"node": side, "profile": f"of_{side}"})
        intersection_size = F.size(
            F.array_intersect("of_a.shingles", "of_b.shingles")
        ).cast("long")
        total_size = F.size("of_a.shingles").cast("long") + F.size("of_b.shingles")
        is_match = (100 + self.percent) * intersection_size >= self.percent * total_size
        for ordering in self.further_orders:
            is_match = (
                F.arrays_overlap(f"of_a.prefix_{ordering}", f"of_b.prefix_{ordering}")
                & is_match
            )
        similarity = (intersection_size / (total_size - intersection_size)).alias(
            "similarity"
        )
        return pairs.filter(is_match).select("component_a", "component_b", similarity)

    def _indexed(self) -> DataFrame:
        """Compute each row's `node`, set `size` and `prefix` under the first ordering."""
        width = self.width
        percent = self.percent
        levels = self.levels

        def index_batch(batch: pa.RecordBatch) -> tuple:
            sets = ShingleSets.of(batch["text"], width)
            prefix = to_list_array(
                *sets.prefixes(levels.value, 0, percent, extended=True)
            )
            return batch["row_key"], sets.digests(), sets.sizes, prefix

        schema = f"row_key {ROW_KEY_TYPE}, node binary, size long, prefix array<long>"
        return map_slices(self.texts, index_batch, schema)

    def _profiles(self) -> DataFrame:
        """Compute `shingles` and the remaining orderings' prefixes, only for nodes with entries."""
        width = self.width
        percent = self.percent
        levels = self.levels
        orderings = self.further_orders

        def build_profiles(batch: pa.RecordBatch) -> tuple:
            sets = ShingleSets.of(batch["text"], width)
            prefixes = (
                sets.prefixes(levels.value, ordering, percent) for ordering in orderings
            )
            # Truncating tokens to 32 bits is safe for a filter: it only adds a few false positives.
            truncated_prefixes = (
                to_list_array(tokens.astype(np.int32), offsets)
                for tokens, offsets in prefixes
            )
            return (
                sets.digests(),
                to_list_array(sets.hashes.view(np.int64), sets.offsets),
                *truncated_prefixes,
            )

        representatives = self.indexed.groupBy("node").agg(
            F.min("row_key").alias("row_key")
        )
        candidate_keys = representatives.join(
            self.entries.select("node").distinct(), "node"
        ).select("row_key")
        candidate_texts = _deduplicate_by_keys(
            self.texts, candidate_keys, F.octet_length("text")
        ).select("text")
        prefix_schema = "".join(
            f", prefix_{ordering} array<int>" for ordering in orderings
        )
        return map_slices(
            candidate_texts,
            build_profiles,
            f"node binary, shingles array<long>{prefix_schema}",
        )


def _build_block_entries(indexed: DataFrame, percent: int) -> DataFrame:
    """Build one entry per `block` and `node`, with its `size`, `reach` and shared `tokens` count."""
    postings = indexed.selectExpr(
        "*", "posexplode(prefix) AS (position, token)"
    ).selectExpr(
        "token",
        "node",
        "size",
        f"((100 + {percent}) * (size - position) - {percent} * size) div {percent} AS reach",
        f"if(token >= {FIRST_HOT_TOKEN}, hash(row_key), 0) AS salt",
    )
    # Hot tokens are salted to avoid skew, and all their postings are assumed to be shared.
    is_hot = F.col("token") >= FIRST_HOT_TOKEN
    token_window = Window.partitionBy("token", "salt")
    node_bounds = {
        "least": F.min("node").over(token_window),
        "greatest": F.max("node").over(token_window),
    }
    shared_postings = postings.withColumns(node_bounds).filter(
        is_hot | (F.col("least") != F.col("greatest"))
    )
    # Similar texts share many tokens. Merging their posting lists loses no candidate pairs.
    block = F.when(is_hot, F.col("token")).otherwise(F.xxhash64("least", "greatest"))
    return shared_postings.groupBy(
        block.alias("block"), is_hot.alias("hot"), "node", "size"
    ).agg(F.max("reach").alias("reach"), F.count("*").alias("tokens"))


def _filter_candidate_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Keep the entries that could match another entry in their block."""
    # Many texts share a passage or two. A match must also share the smaller set's extra tokens.
    candidate_nodes = entries.groupBy("node", "size").agg(
        F.sum("tokens").alias("tokens")
    )
    candidate_nodes = candidate_nodes.filter(
        f"tokens > size * {percent} div {100 * SHINGLES_PER_EXTRA_TOKEN}"
    )
    entries = entries.filter(f"100 * reach >= {percent} * size")
    entries = lookup_join(entries, candidate_nodes.select("node"), "node", "left_semi")
    size_window = Window.partitionBy(
        "block", F.when(F.col("hot"), F.col("node"))
    ).orderBy("size")
    max_preceding_reach = F.max("reach").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_candidate = (F.col("size") <= max_preceding_reach) | (
        F.lead("size").over(size_window) <= F.col("reach")
    )
    entries = entries.withColumn("partnered", has_candidate).filter("hot OR partnered")
    return entries.selectExpr("block", "node", "size", "reach", "node AS component")


def _relabel_components(df: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Replace each `component` with its merged component from `component_mapping`, if any."""
    joined = lookup_join(
        df, component_mapping.toDF("component", "into"), "component", "left"
    )
    return joined.withColumn("component", F.coalesce("into", "component")).drop("into")


def _entry_struct() -> Column:
    return F.struct("node", "component", "size", "reach")


def _select_candidate_pairs(joined: DataFrame) -> DataFrame:
    """Return the distinct cross-component (entry, `other`) pairs that pass the length filter."""
    endpoints = "struct(node, component), struct(other.node, other.component)"
    return (
        joined.filter(f"component != other.component AND {_LENGTH_FILTER}")
        .selectExpr(f"least({endpoints}) AS low", f"greatest({endpoints}) AS high")
        .select("low.*", "high.*")
        .toDF("a", "component_a", "b", "component_b")
        .distinct()
    )


def _with_hubs(entries: DataFrame) -> DataFrame:
    """Add the block's `hubs` to each entry.

    One hub has the fewest rare shingles, which is typical of an original with many edited copies.
    The other is sampled by hash, so it most likely belongs to the block's largest group.
    """
    central_hub = F.min_by(
        _entry_struct(), F.struct(-F.col("reach") / F.col("size"), "node")
    )
    sampled_hub = F.min_by(_entry_struct(), F.xxhash64("node"))
    hubs = entries.groupBy("block").agg(
        F.array_distinct(F.array(central_hub, sampled_hub)).alias("hubs")
    )
    return lookup_join(entries, hubs, "block")


def _generate_hub_pairs(entries: DataFrame) -> DataFrame:
    return _select_candidate_pairs(entries.withColumn("other", F.explode("hubs")))


def _generate_cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Generate the candidate pairs in each block whose nodes are in different components.

    Entries are first joined to one summary row per component, which prunes an entry's own component
    and any that fail the length filter in one step. A pair's smaller set always has `reach` >= `size`.
    """
    smaller_entries = entries.filter("reach >= size")
    summaries = smaller_entries.groupBy("block", "component").agg(
        F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "other"
        )
    )
    candidates = lookup_join(
        entries, summaries.withColumnRenamed("component", "target"), "block"
    )
    candidates = candidates.filter(f"component != target AND {_LENGTH_FILTER}").drop(
        "other"
    )
    target_entries = smaller_entries.select(
        "block", F.col("component").alias("target"), _entry_struct().alias("other")
    )
    return _select_candidate_pairs(
        lookup_join(candidates, target_entries, ["block", "target"])
    )
