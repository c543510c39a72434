"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Let `n[g]` be the
number of open sequences with room for exactly `g` more tokens. Each piece is placed to minimize the
sum of `n[g]` squared. This keeps all gap sizes available, so most sequences end up exactly full.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hemicycle.llm.frames import let, add_global_rank
from hemicycle.llm.tasks import ship_library
from hemicycle.operators.joins import lookup_join
from hemicycle.sources.scratch import materialized

MAX_SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 100_000

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_INFINITY = 1 << 40


def split_into_pieces(
    tokens: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Split `tokenize` output into pieces: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `ids`.

    Only documents longer than `capacity` are split. The first piece holds the remainder and the
    rest are full. Documents without tokens produce no pieces. `ids_crc32` is the checksum of `ids`.
    """
    n_pieces = F.expr(f"(n_tokens + {capacity - 1}) div {capacity}").cast("int")

    def build_piece(token_ids: Column, index: Column) -> Column:
        end = F.col("n_tokens") - (n_pieces - 1 - index).cast("long") * capacity
        start = F.greatest(end - capacity, F.lit(0))
        id_bytes = F.col("width")
        ids = F.substr(
            token_ids,
            (start * id_bytes + 1).cast("int"),
            ((end - start) * id_bytes).cast("int"),
        )
        fields = {"piece": index, "start": start, "length": end - start, "ids": ids}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def split_ids(token_ids: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), n_pieces - 1),
            lambda index: build_piece(token_ids, index),
        )

    docs = tokens.filter("n_tokens > 0").withColumn(
        "width", F.expr("length(ids) div n_tokens")
    )
    # Reading a binary column copies it, so bind it once to avoid a copy per piece.
    pieces = docs.select("doc_id", F.inline(let(F.col("ids"), split_ids)))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(*_PIECE_COLUMNS, "ids")


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return the layout: `split_into_pieces` rows without `ids`, plus `sequence_id` and `offset`.

    Pieces are sorted by length and assigned round-robin to groups of at most `group_pieces`, so all
    groups have the same length distribution regardless of duplicates or ties. Each group is packed
    independently. Duplicate rows and null ids are packed like any other row, and the layout does
    not depend on the input partitioning. A piece that cannot fit fails the job.
    """
    with materialized(pieces.select(_PIECE_COLUMNS)) as piece_metadata:
        ranked_pieces, n_pieces = add_global_rank(
            piece_metadata, "length", "doc_id", "piece", "start", "ids_crc32"
        )
    n_groups = max(-(-n_pieces // group_pieces), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        local_ids, offsets = pack_lengths(group["length"].to_pylist(), capacity)
        sequence_ids = local_ids * n_groups + group["group"].to_numpy()
        return pa.table(
            [*group.select(_PIECE_COLUMNS).columns, sequence_ids, offsets], schema.names
        )

    schema = StructType([ranked_pieces.schema[name] for name in _PIECE_COLUMNS])
    schema = schema.add("sequence_id", LongType()).add("offset", LongType())
    ship_library(pieces.sparkSession)
    pieces_with_group = ranked_pieces.withColumn("group", F.col("rank") % n_groups)
    return pieces_with_group.groupBy("group").applyInArrow(pack_group, schema)


def assemble_sequences(layout: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, per-piece `doc_ids` and `offsets`, and `ids`."""
    join_key = F.struct(*_PIECE_COLUMNS).alias("key")
    unique_pieces = pieces.select(join_key, "ids").dropDuplicates(["key"])
    layout_with_ids = lookup_join(
        layout.select(join_key, "sequence_id", "offset"), unique_pieces, "key"
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "key.doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        layout_with_ids.groupBy("sequence_id")
        .agg(F.sum("key.length").alias("n_tokens"), parts)
        .withColumns(
            {"doc_ids": F.col("parts.doc_id"), "offsets": F.col("parts.offset")}
        )
        .select("sequence_id", "n_tokens", "doc_ids", "offsets", ids.alias("ids"))
    )


def pack_lengths(lengths: list[int], capacity: int) -> np.ndarray:
    """Return the sequence id and offset of each piece in one group.

    Pieces are placed longest first, unless another piece exactly fills the gap just left.
    """
    pending = defaultdict(list)
    for index, length in enumerate(lengths):
        pending[length].append(index)
    packer = SumOfSquaresPacker(capacity)
    placements = np.empty((2, len(lengths)), np.int64)
    for max_length in sorted(pending, reverse=True):
        gap = max_length
        while pending[length := gap if pending[gap] else max_length]:
            sequence_id, offset = packer.place(length)
            placements[:, pending[length].pop()] = sequence_id, offset
            gap = capacity - offset - length
    return placements


class SumOfSquaresPacker:
    """Bin packer for one group that indexes open sequences by gap (remaining capacity)."""

    def __init__(self, capacity: int) -> None:
        self._capacity, self._opened = capacity, 0
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]
        # Per gap, the change in the sum from removing a sequence. A new one can always be opened.
        self._taking = np.full(capacity + 1, _INFINITY)
        self._taking[capacity] = 0
        # Per gap, the change in the sum from adding a sequence. Full sequences are no longer open.
        self._leaving = np.ones(capacity + 1, np.int64)
        self._leaving[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence id and offset, breaking ties by smallest gap."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit into {self._capacity}"
            )
        gap = length + int((self._taking[length:] + self._leaving[:-length]).argmin())
        if gap == self._capacity:
            sequence_id, self._opened = self._opened, self._opened + 1
        else:
            sequence_id = self._sequences[gap].pop()
            self._recount(gap)
        if gap > length:
            self._sequences[gap - length].append(sequence_id)
            self._recount(gap - length)
        return sequence_id, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._sequences[gap])
        self._taking[gap] = 1 - 2 * count if count else _INFINITY
        self._leaving[gap] = 1 + 2 * count
