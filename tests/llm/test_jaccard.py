import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hemicycle.llm import jaccard
from hemicycle.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from hemicycle.llm.queries import near_duplicate_groups
from hemicycle.llm.shingles import COUNTER_BITS, ShingleSets
from tests.compare import assert_same_rows, expected_by_sql, sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents_df,
    sort_rows,
    random_text,
    split_words,
)


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def reference_clusters(rows, width=5, percent=75):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], percent
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_doc_id(label):
        ids = (
            i
            for (i, _), row_label in zip(rows, labels)
            if row_label == label and i is not None
        )
        return min(ids, default=None)

    return sort_rows(
        (row[0], len(shingle_set), get_min_doc_id(label))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def borderline_rows():
    """Yield edited copies, shared passages and overlapping excerpts around the Jaccard threshold."""
    rng = random.Random(5)
    passage = random_text(20, 60)
    source_words = random_text(21, 400).split()
    yield from (
        apply_random_edits(random_text(n % 4, 90), rng, rng.randrange(5))
        for n in range(120)
    )
    yield from (
        f"{passage} {random_text(100 + n, rng.randrange(5, 40))}" for n in range(300)
    )
    starts = (rng.randrange(340) for _ in range(90))
    yield from (
        " ".join(source_words[start : start + rng.randrange(40, 60)])
        for start in starts
    )


def test_groups_match_brute_force_on_edge_cases_and_borderline_rows(spark):
    base_words = random_text(30, 16).split()
    at_threshold = [(20, " ".join(base_words)), (21, " ".join(base_words[:13]))]
    below_threshold = [
        (22, random_text(31, 16)),
        (23, " ".join(random_text(31, 16).split()[:12])),
    ]
    rows = [*EDGE_CASE_ROWS, *at_threshold, *below_threshold, (24, random_text(10, 60))]
    rows += enumerate(borderline_rows(), start=100)
    expected = reference_clusters(rows)
    assert {(21, 9, 20), (23, 8, 23), (None, 56, 24), (5, 1, 4), (2, 0, 2)} <= set(
        expected
    )
    assert (
        sorted_tuples(find_similarity_groups(documents_df(spark, rows, extra=True)))
        == expected
    )


def test_groups_short_overlapping_texts_with_custom_settings(spark):
    rng = random.Random(6)
    rows = [
        (n, random_text(n, rng.randrange(1, 12), vocabulary=24)) for n in range(400)
    ]
    result = find_similarity_groups(
        documents_df(spark, rows), width=1, percent=60, orders=2
    )
    assert sorted_tuples(result) == reference_clusters(rows, width=1, percent=60)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = [*enumerate(list(borderline_rows())[::2]), (1000, None), (1001, "")]
    shingle_sets = {doc_id: frozenset(shingles(text, 5)) for doc_id, text in rows}
    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }
    members, pairs = find_similar_pairs(documents_df(spark, rows))
    assert sorted_tuples(members) == [
        (doc_id, canonical_ids.get(shingle_set, doc_id))
        for doc_id, shingle_set in shingle_sets.items()
    ]
    assert sorted_tuples(pairs) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(canonical_ids.values()), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 75)
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(7)
    candidate_counts = []
    original_links = jaccard._Join.links

    def links_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_links(join, candidates)

    monkeypatch.setattr(jaccard._Join, "links", links_spy)
    rows = [
        (n, apply_random_edits(random_text(1, 200), rng, n % 3)) for n in range(3000)
    ]
    assert set(
        sorted_tuples(find_similarity_groups(documents_df(spark, rows)), "component_id")
    ) == {(0,)}
    assert sum(candidate_counts) < 5 * len(rows)


def test_prefix_filters_keep_all_similar_pairs_and_prune_more_when_combined():
    texts = list(borderline_rows())[::3]
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    levels = np.zeros(1 << COUNTER_BITS, np.uint8)
    pairs = list(combinations(range(len(texts)), 2))
    candidate_sets = []
    for order in range(3):
        tokens, offsets = shingle_sets.prefixes(levels, order, 75)
        prefixes = [set(part) for part in np.split(tokens, offsets[1:-1])]
        candidate_sets.append({(a, b) for a, b in pairs if prefixes[a] & prefixes[b]})
    exact_sets = [shingles(text, 5) for text in texts]
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(exact_sets[a], exact_sets[b], 75)
    }
    assert (
        similar_pairs
        and similar_pairs <= set.intersection(*candidate_sets) < candidate_sets[0]
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = random_text(1, 100)
    expected = [(3, text), (3, "other"), (5, ""), (6, None)]
    rows = [*expected, (3, text), (None, text), (4, text + " more")]
    deduplicated = drop_near_duplicates(documents_df(spark, rows, extra=True))
    assert sorted_tuples(deduplicated) == sort_rows(
        (*row, "site", *CONFLICTING_COLUMNS) for row in expected
    )


def test_query_matches_reference_sql(spark, realistic):
    expected = expected_by_sql(realistic, "near_duplicate_groups")
    assert_same_rows(near_duplicate_groups(spark, realistic), expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert sorted_tuples(find_similarity_groups(documents_df(spark, []))) == []
    with pytest.raises(ValueError):
        find_similarity_groups(documents_df(spark, []), percent=0)
