"""Compact MinHash fingerprints for estimating the Jaccard similarity of two documents.

Uses one-permutation hashing (Li, Owen and Zhang 2012) with optimal densification (Shrivastava
2017), stored as b-bit values (Li and König 2010). Fingerprinting and comparison are native column
expressions, so they need no shuffle and also work on streaming DataFrames.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemicycle.llm.frames import integers, let

# Binned hash layout, from high to low bits: bin index, empty-bin flag, 40-bit value.
_BIN_SHIFT = 41
_EMPTY_BIN_FLAG = 1 << 40
_DIRECT_PROBES = 24


@dataclass(frozen=True)
class MinHash:
    """Builds fingerprints of `bins` values of `bits` bits each, over shingles of `width` words."""

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError("bits must divide 32, and bins * bits be a multiple of 64")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed fingerprint of the full text as an array of 64-bit integers.

        Case and differences in ASCII whitespace are ignored. A text with fewer than `width` words
        forms a single shingle, so null, empty and blank texts have the same fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        return reduce(
            let, (self._binned, self._minima, self._densified, self._packed), words
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity from 0 to 1, or return null if either fingerprint is null.

        The estimate is corrected for chance collisions between values truncated to `bits` bits.
        """
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def add_mismatches(acc: Column, xor_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(xor_word, shift) for shift in range(self.bits)
            )
            any_bit_set = reduce(lambda x, y: x.bitwiseOR(y), shifted)
            return acc + F.bit_count(any_bit_set.bitwiseAND(low_bit_mask))

        xor_words = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        mismatch_count = F.aggregate(xor_words, F.lit(0), add_mismatches)
        similarity = 1 - mismatch_count / (self.bins * (1 - 0.5**self.bits))
        return let(similarity, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _binned(self, words: Column) -> Column:
        """Return one hash per shingle, sorted, with a sentinel at the end of each bin."""

        def hash_shingle(start: Column) -> Column:
            shingle_hash = F.xxhash64(
                *(F.get(words, start + offset) for offset in range(self.width))
            )
            return F.pmod(shingle_hash, F.lit(self.bins << _BIN_SHIFT)).bitwiseAND(
                ~_EMPTY_BIN_FLAG
            )

        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - self.width, F.lit(0)))
        sentinels = integers(
            [index << _BIN_SHIFT | _EMPTY_BIN_FLAG for index in range(self.bins)]
        )
        return F.sort_array(F.concat(F.transform(starts, hash_shingle), sentinels))

    def _minima(self, sorted_hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null if the bin contains only its sentinel."""
        first_per_bin = F.filter(
            sorted_hashes,
            lambda _, i: (i == 0) | _is_empty_bin(F.get(sorted_hashes, i - 1)),
        )
        return F.transform(
            first_per_bin, lambda value: F.when(~_is_empty_bin(value), value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from a non-empty one, using a separate probe sequence per bin.

        If all direct probes miss, fall back to a random permutation, whose first non-empty bin is
        the one with the smallest hash. This guarantees a result even for very short texts.
        """

        def densify_bin(
            bin_min: Column, bin_index: Column, non_empty: Column
        ) -> Column:
            def with_probe_order(value: Column) -> Column:
                probe_order = F.xxhash64(bin_index, F.shiftright(value, _BIN_SHIFT))
                return F.struct(probe_order.alias("turn"), value.alias("value"))

            probes = (
                F.get(
                    minima, F.pmod(F.hash(bin_index, F.lit(attempt)), F.lit(self.bins))
                )
                for attempt in range(_DIRECT_PROBES)
            )
            fallback = F.array_min(F.transform(non_empty, with_probe_order))["value"]
            # Rehash with the bin index so that bins filled from one value collide independently.
            return F.xxhash64(bin_index, F.coalesce(bin_min, *probes, fallback))

        return let(
            F.filter(minima, lambda value: value.isNotNull()),
            lambda non_empty: F.transform(
                minima, lambda bin_min, i: densify_bin(bin_min, i, non_empty)
            ),
        )

    def _packed(self, values: Column) -> Column:
        values_per_word = 64 // self.bits
        value_mask = (1 << self.bits) - 1

        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(value.bitwiseAND(value_mask))

        def pack_word(start: Column) -> Column:
            return F.aggregate(
                F.slice(values, start, values_per_word),
                F.lit(0).cast("long"),
                append_bits,
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(values_per_word)), pack_word
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))


def _is_empty_bin(value: Column) -> Column:
    return value.bitwiseAND(_EMPTY_BIN_FLAG) != 0
