from statistics import mean

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hemicycle.llm.fingerprints import MinHash, as_hex
from hemicycle.sources.literals import literal_table
from tests.compare import sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents_df, executed_plan, random_text


def estimate_similarities(spark, pairs, minhash=MinHash()):
    df = literal_table(spark, pairs, "a string, b string")
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    return [value for (value,) in df.select(similarity).collect()]


def overlapping_texts(seed, shingles, shift):
    """Return two texts with `shingles` shingles each, of which `shift` differ."""
    words = random_text(seed, shingles + 4 + shift, vocabulary=10**9).split()
    return " ".join(words[: shingles + 4]), " ".join(words[shift:])


def test_nonempty_bins_store_low_bits_of_rehashed_minimum(spark):
    words, minima = random_text(1, 500).split(), {}
    for start in range(len(words) - 4):
        shingle_hash = 42
        for word in words[start : start + 5]:
            shingle_hash = xxh64_intdigest(word.encode(), shingle_hash)
        binned = shingle_hash % (16 << 41) & ~(1 << 40)
        minima[binned >> 41] = min(binned, minima.get(binned >> 41, binned))
    expected = bytes(
        xxh64_intdigest(
            min_hash.to_bytes(8, "little"),
            xxh64_intdigest(bin_id.to_bytes(4, "little"), 42),
        )
        % 256
        for bin_id, min_hash in sorted(minima.items())
    )
    hex_fingerprint = as_hex(MinHash(bins=16, bits=8).fingerprint("text"))
    assert sorted_tuples(
        documents_df(spark, [(1, " ".join(words))]).select(hex_fingerprint)
    ) == [(expected.hex(),)]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("shingles, shift", [(3, 1), (40, 10), (600, 60), (600, 400)])
def test_estimates_are_unbiased_regardless_of_bin_occupancy(
    spark, bits, shingles, shift
):
    pairs = [overlapping_texts(seed, shingles, shift) for seed in range(40)]
    true_jaccard = (shingles - shift) / (shingles + shift)
    collision_prob = 0.5**bits
    errors = [
        value - true_jaccard
        for value in estimate_similarities(spark, pairs, MinHash(bits=bits))
    ]
    match_prob = true_jaccard + (1 - true_jaccard) * collision_prob
    variance_of_256_permutations = (
        match_prob * (1 - match_prob) / 256 / (1 - collision_prob) ** 2
    )
    assert abs(mean(errors)) < 0.03
    # Densification at most doubles the variance, and an estimate from only 40 pairs is noisy.
    assert mean(error**2 for error in errors) < 4 * variance_of_256_permutations


def test_unrelated_texts_have_low_similarity_even_with_one_shingle(spark):
    pairs = [(f"a{n}", f"b{n}") for n in range(60)] + [
        (random_text(1, 900), random_text(2, 900)),
        ("", "a"),
    ]
    assert all(0 <= value < 0.07 for value in estimate_similarities(spark, pairs))


def test_normalizes_case_whitespace_and_null_text(spark):
    pairs = [("One  two\nÉté", "one two été "), (None, ""), ("", " \n"), (None, None)]
    assert estimate_similarities(spark, pairs) == [1.0] * 4


def test_fingerprints_edge_cases_without_python_udfs_or_shuffle(spark):
    minhash = MinHash()
    hex_fingerprint = as_hex(minhash.fingerprint("text"))
    similarity_to_null = minhash.likeness(
        minhash.fingerprint("text"), F.lit(None).cast("array<long>")
    )
    result = documents_df(spark, EDGE_CASE_ROWS, extra=True).select(
        hex_fingerprint.alias("a"), similarity_to_null.alias("b")
    )
    assert not any(
        keyword in executed_plan(result) for keyword in ("Python", "Arrow", "Exchange")
    )
    fingerprints, similarities = zip(*sorted_tuples(result))
    assert set(map(len, fingerprints)) == {256} and set(similarities) == {None}
    assert len(set(fingerprints)) == len(EDGE_CASE_ROWS) - 5
    assert sorted_tuples(documents_df(spark, []).select(hex_fingerprint)) == []


def test_rejects_sizes_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        MinHash(bins=100, bits=3)
