"""Mine voting coalitions per term as closed frequent itemsets of supporting parties.

Decisions are pre-aggregated by supporter set, so later steps do not scale with the vote count. The
search is then partitioned by a coalition's first two parties, and each partition visits only closed
itemsets, using prefix-preserving extension (Uno, Kiyomi and Arimura, "LCM ver. 2", 2004).
Enumerating all frequent itemsets would double the work for each extra party in unanimous votes.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join
from hemicycle.session import state_partition_count
from hemicycle.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COALITION_COLUMNS = ["parties", "decisions", "alone", "accepted"]


def find_voting_coalitions(
    keyed_votes: DataFrame, decisions: DataFrame, min_support_percent: int = 10
) -> DataFrame:
    """Rank each term's coalitions that support at least `min_support_percent` of its decisions.

    A party supports a decision if it cast more votes for than against. A coalition is a closed set
    of two or more parties: adding any party would lower its `decisions` count. `alone` counts the
    decisions that no other party supports, and `accepted` counts those that passed.
    """
    supporter_sets = materialize(_count_supporter_sets(keyed_votes, decisions))
    term_totals = supporter_sets.groupBy("term_id").agg(
        F.sum("decisions").alias("term_decisions")
    )
    prefixed_sets = (
        lookup_join(supporter_sets, term_totals, "term_id")
        .withColumn("first", F.explode("supporters"))
        .withColumn("second", F.explode("supporters"))
        .where("first < second")
    )

    def mine_prefix_group(prefix_group: pd.DataFrame) -> pd.DataFrame:
        coalitions = pd.DataFrame(
            _mine_closed_itemsets(prefix_group, min_support_percent),
            columns=_COALITION_COLUMNS,
        )
        return coalitions.assign(**prefix_group[["term_id", "term_decisions"]].iloc[0])

    schema = """parties array<string>, decisions bigint, alone bigint, accepted bigint,
        term_id bigint, term_decisions bigint"""
    group_keys = ("term_id", "first", "second")
    # The groups are small but compute-heavy, so their partitions must not be coalesced by size.
    prefixed_sets = prefixed_sets.repartition(
        state_partition_count(prefixed_sets.sparkSession), *group_keys
    )
    rank_window = Window.partitionBy("term_id").orderBy(F.desc("decisions"), "parties")
    rank = F.row_number().over(rank_window)
    return (
        prefixed_sets.groupBy(*group_keys)
        .applyInPandas(mine_prefix_group, schema)
        .select(
            "term_id",
            rank.cast("bigint").alias("coalition_rank"),
            *_COALITION_COLUMNS,
            "term_decisions"
        )
    )


def _count_supporter_sets(keyed_votes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Count total and accepted decisions per term and set of `supporters`."""
    for_against_votes = keyed_votes.where(
        "party IS NOT NULL AND vote IN ('for', 'against')"
    )
    return (
        for_against_votes.groupBy("term_id", "decision_id", "party")
        .agg(F.expr("sum(if(vote = 'for', 1, -1)) > 0 AS supports"))
        .groupBy("term_id", "decision_id")
        .agg(
            F.expr(
                "sort_array(collect_list(party) FILTER (WHERE supports)) AS supporters"
            )
        )
        .join(decisions.select("decision_id", "outcome"), "decision_id")
        .groupBy("term_id", "supporters")
        .agg(
            F.expr("count(*) AS decisions"),
            F.expr("count_if(outcome = 'accepted') AS accepted"),
        )
    )


def _mine_closed_itemsets(
    prefix_group: pd.DataFrame, min_support_percent: int
) -> Iterator[tuple]:
    """Yield the closed frequent itemsets prefixed by the group's `first` and `second` parties."""
    party_indices, parties = pd.factorize(
        np.concatenate(prefix_group["supporters"].tolist()), sort=True
    )
    set_sizes = prefix_group["supporters"].map(len).to_numpy()
    support_matrix = np.zeros((len(prefix_group), len(parties)), bool)
    support_matrix[
        np.repeat(np.arange(len(prefix_group)), set_sizes), party_indices
    ] = True
    weights = prefix_group["decisions"].to_numpy()
    accepted_counts = prefix_group["accepted"].to_numpy()
    first_row = prefix_group.iloc[0]
    min_support = -(-first_row["term_decisions"] * min_support_percent // 100)

    second_idx = parties.searchsorted(first_row["second"])
    stack = [(np.arange(len(prefix_group)), parties == first_row["first"], second_idx)]
    while stack:
        rows, parent_mask, added_idx = stack.pop()
        support_counts = weights[rows] @ support_matrix[rows]
        closure_mask = support_counts == support_counts[added_idx]
        # Skip closures that add an earlier party; they are reached from that party's branch.
        if support_counts[added_idx] >= min_support and np.array_equal(
            closure_mask[:added_idx], parent_mask[:added_idx]
        ):
            exact_match_count = weights[
                rows[set_sizes[rows] == closure_mask.sum()]
            ].sum()
            yield parties[closure_mask], support_counts[
                added_idx
            ], exact_match_count, accepted_counts[rows].sum()
            candidates = np.flatnonzero(~closure_mask & (support_counts >= min_support))
            for next_idx in candidates[candidates > added_idx]:
                stack.append(
                    (rows[support_matrix[rows, next_idx]], closure_mask, next_idx)
                )
