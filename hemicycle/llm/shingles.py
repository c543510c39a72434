"""Word shingle sets and their prefixes under multiple global orderings, for prefix filtering."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from hemicycle.llm.tasks import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
    sum_partition_vectors,
)
from hemicycle.llm.words import Words, ngram_hashes, mix64

COUNTER_BITS = 20
HOT_SHINGLE_COUNT = 256
SHINGLES_PER_EXTRA_TOKEN = 8
# A token is a shingle's sort key: its frequency level in the top byte, followed by a hash.
_LEVEL_SHIFT = 56
_HOT_LEVEL = 64
FIRST_HOT_TOKEN = _HOT_LEVEL << _LEVEL_SHIFT


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        hashes, offsets = _hash_shingles(texts, width)
        _sort_segments(hashes, offsets)
        is_distinct = np.ones(len(hashes) + 1, bool)
        is_distinct[1:-1] = hashes[1:] != hashes[:-1]
        is_distinct[offsets] = True
        distinct_indices = np.flatnonzero(is_distinct[:-1])
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set, or null for an empty set."""
        sets = (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )
        return pa.array(
            [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()
        )

    def prefixes(
        self,
        levels: np.ndarray,
        order_seed: int,
        threshold_pct: int,
        extended: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's prefix tokens under one ordering, as a flat array with offsets.

        Two sets with at least `threshold_pct` percent similarity share a prefix token under every
        ordering. Frequent shingles always sort last; `order_seed` permutes those within a level.
        If both prefixes are `extended` by k tokens, they share k more tokens.
        """
        level = levels.take(_counter_index(self.hashes)).astype(np.uint64)
        tokens = (
            level << _LEVEL_SHIFT
            | mix64(self.hashes + np.uint64(order_seed)) >> 64 - _LEVEL_SHIFT
        )
        _sort_segments(tokens, self.offsets)
        num_extra = self.sizes // SHINGLES_PER_EXTRA_TOKEN if extended else 0
        lengths = np.minimum(
            self.sizes * (100 - threshold_pct) // 100 + 1 + num_extra, self.sizes
        )
        return tokens[concat_ranges(self.offsets[:-1], lengths)].view(
            np.int64
        ), sizes_to_offsets(lengths)


def compute_frequency_levels(docs_df: DataFrame, width: int) -> np.ndarray:
    """Return a log-scale level for how far each hash bucket's shingle count exceeds the median.

    Every shingle in the corpus is counted into a fixed number of buckets. Levels only affect search
    performance, since any ordering finds all similar pairs. A shingle that is not marked hot occurs
    in at most `2 * median + HOT_SHINGLE_COUNT` documents.
    """

    def count_shingles(batches: Batches) -> np.ndarray:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                counts, _counter_index(_hash_shingles(batch["text"], width)[0]), 1
            )
        return counts

    counts = sum_partition_vectors(
        docs_df.select("text"), count_shingles, np.int64, 1 << COUNTER_BITS
    )
    median = np.median(counts)
    levels = np.log2(1 + np.maximum(counts - median, 0) / (1 + np.sqrt(median))).astype(
        np.uint8
    )
    levels[counts > 2 * median + HOT_SHINGLE_COUNT] += _HOT_LEVEL
    return levels


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, lower=True)
    # Zero-pad short texts so that all their words form a single shingle.
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.first[1:], pad_lengths), 0)
    lengths = words.counts + pad_lengths
    counts = np.maximum(lengths - width + 1, 0)
    ngrams = ngram_hashes(padded, width)[
        concat_ranges(sizes_to_offsets(lengths)[:-1], counts)
    ]
    return mix64(ngrams), sizes_to_offsets(counts)


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - COUNTER_BITS).view(np.int64)


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
