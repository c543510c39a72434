"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

See Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). All rows
between two adjacent nodes share a probe sequence, so overflow is computed from one count per node.
Each row's shard is then looked up from its rank on the ring, without a join.
"""

import hashlib
import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.frames import search_sorted_right, integers, add_global_rank

VIRTUAL_NODES = 128


class SlotRange(NamedTuple):
    """A range of consecutive row ranks mapped to consecutive slots in one shard."""

    first_rank: int
    shard: int
    first_slot: int


def build_hash_ring(
    num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return each node's (position, shard), sorted. Adding shards never moves existing nodes."""

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)

    nodes = (
        (shard, node) for shard in range(num_shards) for node in range(virtual_nodes)
    )
    return sorted((hash_node(shard, node), shard) for shard, node in nodes)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    A row goes to the first node clockwise from its key whose shard has spare capacity. Capacity is
    `1 + slack` times the mean shard size, rounded up; with no slack, sizes differ by at most one.
    More slack means fewer rows are reassigned when shards or rows are added.

    Null is a valid key. Rows with duplicate keys each get a slot and overflow like any other row.
    The result is independent of input partitioning. Existing `shard` and `slot` columns are
    replaced; all others pass through. Collects one count per node and per partition to the driver.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    positions, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes))
    hashed_df = df.select(F.xxhash64(key).alias("position"), F.struct("*").alias("row"))
    row_hash = F.xxhash64(F.col("row").dropFields("shard", "slot").cast("string"))
    hashed_df, num_rows = add_global_rank(
        hashed_df.withColumn("content", row_hash), "position", "content"
    )

    arc_index = search_sorted_right(positions, F.col("position")).alias("arc")
    counts_by_arc = dict(hashed_df.select(arc_index).groupBy("arc").count().collect())
    arc_sizes = [counts_by_arc.get(arc, 0) for arc in range(len(positions) + 1)]
    ranges = _allocate_slot_ranges(
        arc_sizes, node_shards, _compute_shard_capacities(num_rows, num_shards, slack)
    ) or [SlotRange(0, 0, 0)]

    range_index = search_sorted_right([r.first_rank for r in ranges], F.col("rank")) - 1
    shard = F.get(integers([r.shard for r in ranges]), "run").cast("int")
    slot = F.col("rank") + F.get(
        integers([r.first_slot - r.first_rank for r in ranges]), "run"
    )
    assigned_row = F.col("row").withField("shard", shard).withField("slot", slot)
    return (
        hashed_df.withColumn("run", range_index)
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_slot_ranges(
    arc_sizes: list[int], node_shards: tuple[int, ...], capacities: list[int]
) -> list[SlotRange]:
    """Allocate slots for each arc's rows, probing clockwise one node at a time for capacity."""
    bounds = [0, *accumulate(arc_sizes)]
    pending = {arc: bounds[arc] for arc, size in enumerate(arc_sizes) if size}
    loads, ranges, step = [0] * len(capacities), [], 0
    while pending:
        for arc, rank in pending.items():
            shard = node_shards[(arc + step) % len(node_shards)]
            if num_assigned := min(
                bounds[arc + 1] - rank, capacities[shard] - loads[shard]
            ):
                ranges.append(SlotRange(rank, shard, loads[shard]))
                loads[shard] += num_assigned
                pending[arc] += num_assigned
        pending = {arc: rank for arc, rank in pending.items() if rank < bounds[arc + 1]}
        step += 1
    return sorted(ranges)
