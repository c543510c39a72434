"""Store a corpus as one stream of token ids, ordered by `doc_id`, in entropy-coded blocks.

    blocks/part-*.parquet   one row per block: its position, document index and rANS-encoded data
    manifest.json           the shared frequency table and each part's start offset in the stream

Parquet is only a container for the blocks: it provides Spark's task commits on any file system and
lets readers split and skip files. The manifest is written last, so partial output cannot be read.
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm.frames import integers
from hemicycle.llm.rans import RansCodec, normalize_frequencies
from hemicycle.llm.tasks import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    map_batches,
    sizes_to_offsets,
    slice_batches,
    sum_partition_vectors,
)
from hemicycle.sources.files import Location
from hemicycle.sources.scratch import materialized

FORMAT = "rans-token-blocks-1"
BLOCK_TOKENS = 2_000_000

_BLOCK_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, data binary"
# Blocks are large and incompressible, so the writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    tokens_df: DataFrame, path: str, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Write the output of `tokenize` to the new directory `path`.

    Null `doc_id`s sort first. Rows with duplicate `doc_id`s are all written, ordered by a hash of
    their tokens. Documents without tokens keep their entries. A block holds whole documents and is
    flushed once it reaches `block_tokens`. Empty input produces a readable, empty dataset.

    The tokens are materialized once, counted, and range-partitioned by `doc_id` in one shuffle.
    """
    spark = tokens_df.sparkSession
    if Location(spark, path).children():
        raise FileExistsError(path)
    with materialized(
        tokens_df.select("doc_id", "n_tokens", "ids"), compression="zstd"
    ) as staged_df:
        frequencies = normalize_frequencies(_count_token_ids(staged_df))
        sort_cols = ("doc_id", "content")
        keyed_df = staged_df.withColumn("content", F.xxhash64("ids"))
        # Materialized order is stable, so the row id can safely spread duplicates over partitions.
        keyed_df = keyed_df.withColumn("row", F.monotonically_increasing_id())
        sorted_df = keyed_df.repartitionByRange(*sort_cols, "row").sortWithinPartitions(
            *sort_cols
        )

        def encode_blocks(batches: Batches) -> Iterator[tuple]:
            codec = RansCodec(frequencies)
            partition_id = TaskContext.get().partitionId()
            offset = 0
            for docs in _group_into_blocks(batches, block_tokens):
                ids = _flatten_token_ids(docs)
                doc_index = (
                    [docs[name].to_pylist()] for name in ("doc_id", "n_tokens")
                )
                yield [partition_id], [offset], [len(ids)], *doc_index, [
                    codec.encode(ids)
                ]
                offset += len(ids)

        blocks_df = map_batches(
            sorted_df.select(*staged_df.columns), encode_blocks, _BLOCK_SCHEMA
        )
        blocks_df.write.options(**_WRITE_OPTIONS).parquet(f"{path}/blocks")

    sizes = dict(_read_blocks(spark, path).groupBy("part").sum("n_tokens").collect())
    starts = [
        0,
        *accumulate(sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)),
    ]
    manifest = {
        "format": FORMAT,
        "part_starts": starts,
        "frequencies": frequencies.tolist(),
    }
    Location(spark, f"{path}/manifest.json").create_text(json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start`, `n_tokens` and 4-byte token `ids`.

    Blocks are decoded in parallel. A checksum mismatch in any block fails the job.
    """
    blocks_df, frequencies = _open(spark, path)

    def decode_blocks(batches: Batches) -> Iterator[tuple]:
        codec = RansCodec(frequencies)
        for block in _iter_rows(batches):
            offsets = sizes_to_offsets(block["lengths"])
            ids = to_binary_array(codec.decode(block["data"]), offsets)
            yield block["doc_ids"], block["start"] + offsets[:-1], block["lengths"], ids

    return map_batches(
        blocks_df, decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in `[start, stop)` as one row of `start` and `ids` per overlapping block.

    Decoding begins at the nearest checkpoint.
    """
    blocks_df, frequencies = _open(spark, path, start, stop)

    def decode_blocks(batches: Batches) -> Iterator[tuple]:
        codec = RansCodec(frequencies)
        for block in _iter_rows(batches):
            read_start = max(start, block["start"])
            ids = codec.decode(
                block["data"], read_start - block["start"], stop - block["start"]
            )
            yield [read_start], [ids.tobytes()]

    overlapping_df = blocks_df.filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return map_batches(
        overlapping_df.select("start", "data"), decode_blocks, "start long, ids binary"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _open(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> tuple[DataFrame, np.ndarray]:
    """Return the blocks of parts overlapping the range, with `start` added, and the frequencies."""
    manifest = json.loads(Location(spark, f"{path}/manifest.json").read_text())
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} has the unknown format {manifest['format']}")
    starts = manifest["part_starts"]
    blocks_df = _read_blocks(spark, path)
    if stop is not None:
        first_part, last_part = (
            np.searchsorted(starts, [start, stop], "right") - 1
        ).tolist()
        blocks_df = blocks_df.filter(F.col("part").between(first_part, last_part))
    blocks_df = blocks_df.withColumn(
        "start", F.get(integers(starts), "part") + F.col("offset")
    )
    return blocks_df, np.array(manifest["frequencies"])


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _flatten_token_ids(docs: pa.RecordBatch) -> np.ndarray:
    data = get_bytes_and_offsets(docs["ids"])[0]
    num_tokens = docs["n_tokens"].to_numpy().sum()
    return (
        data.view(f"<u{len(data) // num_tokens}")
        if num_tokens
        else np.empty(0, np.uint32)
    )


def _count_token_ids(tokens_df: DataFrame) -> np.ndarray:
    def count_ids(batches: Batches) -> np.ndarray:
        counts = np.zeros(1, np.int64)
        for docs in slice_batches(batches, "ids"):
            new_counts = np.bincount(_flatten_token_ids(docs), minlength=len(counts))
            new_counts[: len(counts)] += counts
            counts = new_counts
        return counts

    return sum_partition_vectors(
        tokens_df.select("n_tokens", "ids"), count_ids, np.int64
    )


def _group_into_blocks(batches: Batches, block_tokens: int) -> Batches:
    """Rebatch rows, flushing each block once it reaches `block_tokens`. The last may be smaller."""
    buffer, remaining = [], block_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            num_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining)) + 1, len(batch)
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining = remaining - cumulative_tokens[num_rows - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], block_tokens
    if buffer:
        yield pa.concat_batches(buffer)
