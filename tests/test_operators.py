"""Compare the generic operators with brute-force implementations on generated data."""

from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hemicycle.operators import intervals
from hemicycle.operators.agreement import (
    count_stances,
    pair_counts,
    pair_counts_by_item,
)
from hemicycle.operators.components import connected_components
from hemicycle.operators.joins import lookup_join, filter_by_keys
from hemicycle.operators.schemas import (
    SchemaMismatch,
    enforce_schema,
    schema_differences,
)
from hemicycle.sources.literals import literal_table
from tests.compare import sorted_tuples

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

DAYS = [date(2026, 1, 1) + timedelta(n) for n in range(14)]
INTERVAL_SCHEMA = "key string, value string, valid_from date, valid_until date"
intervals_strategy = st.lists(
    st.tuples(
        st.sampled_from(["k", "l", None]),
        st.sampled_from(["x", "y", None]),
        st.sampled_from([*DAYS[:12], None]),
        st.sampled_from([*DAYS[:12], None]),
    ),
    min_size=15,
    max_size=40,
)


def interval_contains(start: date | None, end: date | None, day: date) -> bool:
    return start is not None and start <= day <= (end or date.max)


@pytest.fixture
def many_slices(spark_conf):
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@few_examples
@given(intervals_strategy)
def test_interval_lookup_returns_min_value_and_preserves_all_facts(spark, rows):
    facts = list(product(["k", "l", "m", None], DAYS))
    result_df = intervals.interval_lookup(
        literal_table(spark, facts, "key string, day date"),
        literal_table(spark, rows, INTERVAL_SCHEMA),
        "key",
        "day",
        "value",
    )

    def min_value(key, day):
        values = [
            v
            for k, v, *bounds in rows
            if k and v and k == key and interval_contains(*bounds, day)
        ]
        return min(values, default=None)

    assert Counter(sorted_tuples(result_df)) == Counter(
        (*fact, min_value(*fact)) for fact in facts
    )


@few_examples
@given(intervals_strategy)
def test_merge_intervals_preserves_coverage_without_overlap_or_adjacency(spark, rows):
    merged = sorted_tuples(
        intervals.merge_intervals(literal_table(spark, rows, INTERVAL_SCHEMA), ["key"])
    )
    for key, day in product(["k", "l", None], DAYS):
        is_covered = any(
            k == key and interval_contains(*bounds, day) for k, _, *bounds in rows
        )
        assert (
            sum(
                k == key and interval_contains(start, end, day)
                for k, start, end, _ in merged
            )
            == is_covered
        )
    ends = {(key, end) for key, _, end, _ in merged}
    assert not any((key, start - timedelta(1)) in ends for key, start, _, _ in merged)
    non_empty_count = sum(
        interval_contains(start, end, start) for *_, start, end in rows
    )
    assert sum(row[-1] for row in merged) == non_empty_count


@few_examples
@given(intervals_strategy)
def test_daily_counts(spark, rows):
    intervals_df = literal_table(spark, rows, INTERVAL_SCHEMA)
    actual = sorted_tuples(
        intervals.daily_counts(intervals_df, "key", DAYS[2], DAYS[9])
    )
    expected = Counter(
        (k, day)
        for k, _, *bounds in rows
        for day in DAYS[2:10]
        if interval_contains(*bounds, day)
    )
    assert {(key, day): count for key, day, count in actual} == expected


@few_examples
@given(st.randoms(use_true_random=True))
def test_pair_counts_match_brute_force(spark, rng):
    # Covers more items than fit in one bitmap word per lane, a hot key, and a null group.
    items = [0] * 200 + list(range(3000))
    voters = ["a", "B", "é", None]
    votes = [
        (
            None if item % 7 else 1,
            item,
            rng.choice(voters),
            rng.choice(["for", "against", None]),
        )
        for item in rng.choices(items, k=12_000)
    ]
    votes_df = literal_table(
        spark, votes, "term int, item int, voter string, vote string"
    )
    stances_df = count_stances(votes_df, ["term"], "item", "voter")

    votes_by_item = {}
    totals = Counter()
    agreements = Counter()
    for term, item, voter, vote in votes:
        if voter and vote:
            votes_by_item.setdefault((term, item), []).append((voter, vote))
    for (term, _), item_votes in votes_by_item.items():
        for (a, a_vote), (b, b_vote) in product(item_votes, item_votes):
            if a < b:
                totals[term, a, b] += 1
                agreements[term, a, b] += a_vote == b_vote
    for result_df in (
        pair_counts(stances_df, ["term"]),
        pair_counts_by_item(stances_df, ["term"]),
    ):
        assert Counter(sorted_tuples(result_df)) == Counter(
            (*pair, totals[pair], agreements[pair]) for pair in totals
        )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=20, max_size=45
    )
)
def test_connected_components_match_min_label_propagation(spark, edges):
    labels = {node: node for edge in edges for node in edge}
    for _, (a, b) in product(labels, edges):
        labels[a] = labels[b] = min(labels[a], labels[b])
    result_df = connected_components(
        literal_table(spark, [*edges, (None, 1)], "a int, b int")
    )
    assert sorted_tuples(result_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain_df = spark.range(300).selectExpr("id", "id + 1")
    star_df = spark.range(1000, 3000).selectExpr("id", "2000L")
    result_df = (
        connected_components(chain_df.union(star_df)).groupBy("component").count()
    )
    assert sorted_tuples(result_df) == [(0, 300), (1000, 1999)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    fact_df = literal_table(
        spark, zip(["a", "a", "b", None], range(4)), "key string, fact int"
    )
    dim_df = literal_table(spark, [("a", 1), (None, 2)], "key string, detail int")
    assert sorted_tuples(lookup_join(fact_df, dim_df, "key", how)) == sorted_tuples(
        fact_df.join(dim_df, "key", how)
    )


def test_filter_by_keys_returns_exactly_the_matching_rows(spark):
    df = spark.range(20_000).selectExpr("string(id DIV 2) AS key")
    keys_df = spark.range(0, 10_000, 10).selectExpr("string(id) AS key")
    assert sorted_tuples(filter_by_keys(df, keys_df)) == sorted(
        sorted_tuples(keys_df) * 2
    )


def test_schema_must_match_by_column_name_and_exact_type(spark):
    df = spark.sql("SELECT 1 AS size, 'x' AS note, 'y' AS name")
    assert schema_differences(df, "name string, size bigint, day date") == [
        ("size", "wrong_type", "bigint", "int"),
        ("day", "missing", "date", None),
        ("note", "extra", None, "string"),
    ]
    with pytest.raises(SchemaMismatch, match="size: wrong_type"):
        enforce_schema(df, "name string, size bigint, note string")
    assert enforce_schema(df, "name string, note string, size int").columns == [
        "name",
        "note",
        "size",
    ]
