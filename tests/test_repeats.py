"""Duplicate detection avoids shuffling unique keys and still returns exact results."""

from hemicycle.entities import VOTE
from hemicycle.operators import assertions, repeats
from hemicycle.plans.staging import stg_votes
from tests.builders import log_df, log_row
from tests.compare import assert_same_rows, sorted_tuples
from tests.costs import shuffled_bytes


def test_duplicate_check_avoids_shuffling_unique_values(spark):
    df = spark.range(5001).selectExpr("lpad(string(id % 5000), 500, '0') AS key")
    duplicates_df = assertions.duplicate_values({"model": df}, ["model.key"])
    assert 0 < shuffled_bytes(duplicates_df) < 5000 * 50
    assert sorted_tuples(duplicates_df) == [("model", "key", "0" * 500, 2)]


def test_find_duplicate_keys_is_exact_when_bitmap_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MARK_WORDS", 1)
    df = spark.range(3000).selectExpr("nullif(id % 2000, 0) AS key")
    duplicates_df = repeats.find_duplicate_keys(df, ["key"])
    assert sorted_tuples(duplicates_df) == [(key or None, 2) for key in range(1000)]


def test_deduplication_avoids_shuffling_single_version_votes(spark):
    votes = [log_row(str(n), soort="Voor", actor_naam="x" * 300) for n in range(500)]
    votes += [
        log_row("1", token=1, soort="Tegen"),
        log_row("2", token=2, deleted=True),
        votes[3],
    ]
    votes += [
        log_row("gone", deleted=True),
        log_row(None),
        log_row(None, token=3, soort="Voor"),
    ]
    changes_df = log_df(spark, VOTE, votes)
    optimized_df = stg_votes(changes_df, rarely_revised=True)
    baseline_df = stg_votes(changes_df)
    assert shuffled_bytes(optimized_df) < shuffled_bytes(baseline_df) / 4
    assert_same_rows(optimized_df, baseline_df)
