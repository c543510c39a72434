"""Static range asymmetric numeral system (rANS) codec for blocks of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Token `i` of a block belongs to lane `i % lanes`. Each lane has a 64-bit state, all lanes share one
stream of 32-bit words, and one vectorized NumPy step advances them all. Block layout (little-endian):

    header       "rANS", CRC-32 of the frequency table, token count, lane count, steps per segment
    checkpoints  per segment: stream offset, CRC-32 of its ids, the state of each lane
    stream       32-bit words
    trailer      CRC-32 of all preceding bytes

Given the shared frequency table, every block and every segment can be decoded independently.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

from hemicycle.llm.tasks import sizes_to_offsets

LANES = 1024
SEGMENT_STEPS = 512

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIQII")
_TRAILER = struct.Struct("<I")
_STATE_LOWER_BOUND = 1 << 31
_MIN_PRECISION = 20
_TOKENS_PER_LANE = 256


class CorruptBlockError(ValueError):
    """A block that is damaged, or was written with another frequency table."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to a power of two, giving every observed id a frequency of at least 1."""
    counts = counts if counts.any() else np.ones(1, np.int64)
    n_symbols = int(np.count_nonzero(counts))
    total = 1 << max(_MIN_PRECISION, n_symbols.bit_length() + 4)
    frequencies = (counts / counts.sum() * (total - n_symbols)).astype(np.int64) + (
        counts > 0
    )
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a frequency table from `normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = np.asarray(frequencies, "<u8")
        self._starts = sizes_to_offsets(self._frequencies.astype(np.int64)).astype(
            np.uint64
        )
        self._precision = int(self._starts[-1]).bit_length() - 1
        self._table_checksum = zlib.crc32(self._frequencies)

    def encode(self, ids: np.ndarray, segment_steps: int = SEGMENT_STEPS) -> bytes:
        """Encode token ids as one block. Every id must have a nonzero frequency."""
        if not self._frequencies.take(ids).all():
            raise ValueError("an id has no frequency in the table")
        lanes = min(LANES, len(ids) // _TOKENS_PER_LANE + 1)
        segment_size = lanes * segment_steps
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
        states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        stream = []
        words_written = 0
        # rANS is last-in, first-out, so encoding in reverse lets the decoder read forwards.
        for offset in reversed(range(0, len(ids), lanes)):
            symbols = ids[offset : offset + lanes].astype(np.intp)
            state = states[: len(symbols)]
            frequency = self._frequencies.take(symbols)
            (renorm_lanes,) = (state >> (63 - self._precision) >= frequency).nonzero()
            stream.append(state[renorm_lanes].astype("<u4").tobytes())
            words_written += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._precision) + remainder + self._starts.take(symbols)
            )
            if offset % segment_size == 0:
                checkpoints[offset // segment_size] = (
                    words_written,
                    _checksum(ids[offset : offset + segment_size]),
                    states,
                )
        checkpoints["place"] = words_written - checkpoints["place"]
        header = _HEADER.pack(
            _MAGIC, self._table_checksum, len(ids), lanes, segment_steps
        )
        body = b"".join([header, checkpoints.tobytes(), *reversed(stream)])
        return body + _TRAILER.pack(zlib.crc32(body))

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return a block's ids in `[start, stop)`, decoding only the segments that contain them."""
        body = memoryview(block)[: -_TRAILER.size]
        if len(body) < _HEADER.size or block[len(body) :] != _TRAILER.pack(
            zlib.crc32(body)
        ):
            raise CorruptBlockError("the block does not match its checksum")
        magic, table_checksum, n_tokens, lanes, segment_steps = _HEADER.unpack_from(
            body
        )
        if (magic, table_checksum) != (_MAGIC, self._table_checksum):
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        segment_size, stop = lanes * segment_steps, (
            n_tokens if stop is None else min(stop, n_tokens)
        )
        payload = body[_HEADER.size :]
        checkpoints = np.frombuffer(
            payload, _checkpoint_dtype(lanes), -(-n_tokens // segment_size)
        )
        stream = np.frombuffer(payload[checkpoints.nbytes :], "<u4")
        aligned_start = start - start % segment_size
        segments = [
            self._decode_segment(
                checkpoints[offset // segment_size],
                stream,
                min(segment_size, n_tokens - offset),
            )
            for offset in range(aligned_start, stop, segment_size)
        ]
        return np.concatenate([np.empty(0, np.uint32), *segments])[
            start - aligned_start : stop - aligned_start
        ]

    def _decode_segment(
        self, checkpoint: np.void, stream: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        stream_offset = int(checkpoint["place"])
        states = checkpoint["states"].copy()
        ids = np.empty(n_tokens, np.uint32)
        slot_mask = (1 << self._precision) - 1
        for offset in range(0, n_tokens, len(states)):
            state = states[: n_tokens - offset]
            slot = state & slot_mask
            symbols = self._id_of_slot.take(slot.view(np.int64)).astype(np.intp)
            ids[offset : offset + len(symbols)] = symbols
            state >>= self._precision
            state *= self._frequencies.take(symbols)
            state += slot - self._starts.take(symbols)
            (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | stream[stream_offset : stream_offset + len(renorm_lanes)]
            )
            stream_offset += len(renorm_lanes)
        if _checksum(ids) != checkpoint["checksum"]:
            raise CorruptBlockError("a segment's ids do not match their checksum")
        return ids

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        vocab_size = len(self._frequencies)
        ids = np.arange(vocab_size, dtype=np.min_scalar_type(vocab_size))
        return np.repeat(ids, self._frequencies.astype(np.int64))


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
