"""Vectorized word splitting for batches of texts, and 64-bit hashing of words and n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemicycle.llm.tasks import get_bytes_and_offsets, sizes_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word spans for a batch of texts, split on `separators` bytes. A null text has no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` contains words `first[t]:first[t + 1]`;
    its bytes start at `offsets[t]` and end with an appended newline.
    `lower` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE
    ):
        texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.offsets = get_bytes_and_offsets(
            pc.ascii_lower(texts) if lower else texts
        )
        bounds = np.flatnonzero(
            np.diff(isin_bytes(self.data, separators), prepend=True)
        )
        self.starts = bounds[0::2].copy()
        self.ends = bounds[1::2].copy()
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `values`."""
    table = bytes(value in values for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS.take(
            np.minimum(remaining, 8)
        )
        return mix64(chunks ^ remaining.view(np.uint64) * GOLDEN_GAMMA)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) >> 3
    tail_starts = np.repeat(starts[long_spans], num_tail_chunks) + 8 * concat_ranges(
        1, num_tail_chunks
    )
    tail_hashes = hash_chunks(
        tail_starts, np.repeat(ends[long_spans], num_tail_chunks) - tail_starts
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(num_tail_chunks)[:-1]
    )
    return hashes


def extend_ngram_hashes(
    prefix_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return prefix_hashes * GOLDEN_GAMMA + next_word_hashes


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` word hashes."""
    count = max(len(word_hashes) - width + 1, 0)
    ngrams = word_hashes[:count]
    for offset in range(1, width):
        ngrams = extend_ngram_hashes(ngrams, word_hashes[offset : offset + count])
    return ngrams
