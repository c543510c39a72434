"""Member voting behaviour and party membership intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.numbers import safe_ratio, total
from hemicycle.operators.agreement import count_stances, pair_counts
from hemicycle.operators.clustering import cluster_voters
from hemicycle.operators.intervals import contains_day, daily_counts, merge_intervals
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.vectors import build_vote_vectors
from hemicycle.plans.calendar import filter_to_calendar
from hemicycle.settings import Settings
from hemicycle.sources.scratch import materialize


def filter_for_against_votes(member_votes: DataFrame, settings: Settings) -> DataFrame:
    """Return members' for/against votes within the calendar range, with their term."""
    scoped_votes = filter_to_calendar(member_votes, "decided_on", settings)
    return scoped_votes.filter("vote IN ('for', 'against') AND term_id IS NOT NULL")


def member_agreement(member_votes: DataFrame, settings: Settings) -> DataFrame:
    """Count, per term and member pair, how often both voted for/against and how often they agreed."""
    votes = filter_for_against_votes(member_votes, settings)
    pairs = pair_counts(
        count_stances(votes, ["term_id"], "decision_id", "member_id"), ["term_id"]
    )
    pairs = pairs.toDF("term_id", "member_a", "member_b", "both_voted", "same_vote")
    return pairs.withColumn(
        "share", safe_ratio("same_vote", "both_voted", settings.min_shared)
    )


def compute_member_dissent(member_votes: DataFrame, settings: Settings) -> DataFrame:
    """Count how often members voted against the majority of the party whose seat they held.

    There is no party line on a decision where the party's votes are tied.
    """
    seated_votes = filter_for_against_votes(member_votes, settings).filter(
        "seat_party_id IS NOT NULL"
    )
    join_keys = ["decision_id", "seat_party_id"]
    vote_counts = seated_votes.groupBy("term_id", *join_keys, "member_id").agg(
        F.expr("count_if(vote = 'for') AS ayes"),
        F.expr("count_if(vote = 'against') AS noes"),
    )
    party_margins = vote_counts.groupBy(*join_keys).agg(
        F.expr("sum(ayes - noes) AS margin")
    )
    return (
        lookup_join(vote_counts, party_margins, join_keys)
        .groupBy("term_id", "seat_party_id", "member_id")
        .agg(
            F.expr("sum(ayes + noes) AS votes"),
            F.expr("sum(if(margin = 0, 0, ayes + noes)) AS votes_with_line"),
            F.expr("sum(if(margin > 0, noes, if(margin < 0, ayes, 0))) AS dissents"),
        )
    )


def membership_spells(membership: DataFrame) -> DataFrame:
    """Merge seat assignments into continuous intervals per member and party."""
    membership_keys = ["member_id", "party_id"]
    return merge_intervals(membership.dropna(subset=membership_keys), membership_keys)


def count_votes_per_interval(
    intervals: DataFrame, member_votes: DataFrame
) -> DataFrame:
    """Count the votes a member cast during each of their membership intervals."""
    daily_votes = member_votes.groupBy(
        F.col("member_id").alias("voter"), "decided_on"
    ).count()
    join_condition = F.expr("member_id = voter") & contains_day("decided_on")
    return (
        intervals.join(daily_votes, join_condition, "left")
        .groupBy(*intervals.columns)
        .agg(total("count"))
        .toDF(
            "member_id", "party_id", "spell_from", "spell_until", "assignments", "votes"
        )
    )


def compute_roll_call_attendance(
    member_votes: DataFrame,
    decisions: DataFrame,
    membership: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count the roll calls held while each member had a seat, by term and attendance status.

    The statuses are `took_part`, `not_voted`, `unreadable` (only unreadable votes) and `unrecorded`
    (no vote record). Seats and roll calls are pre-aggregated by day before the join, so the work on
    seats is bounded by the calendar length regardless of the number of roll calls.
    """
    roll_call_ids = decisions.filter("vote_method = 'roll_call'").select("decision_id")
    vote_counts = materialize(
        lookup_join(member_votes, roll_call_ids, "decision_id", "left_semi")
        .groupBy("decided_on", "decision_id", "member_id")
        .agg(
            F.expr("count_if(vote IN ('for', 'against')) AS sided"),
            F.count("vote").alias("read"),
        )
    )
    daily_roll_calls = vote_counts.groupBy("decided_on").agg(
        F.count_distinct("decision_id").alias("roll_calls")
    )
    daily_attendance = vote_counts.groupBy("decided_on", "member_id").agg(
        F.expr("count_if(sided > 0) AS took_part"),
        F.expr("count_if(sided = 0 AND read > 0) AS not_voted"),
        F.expr("count_if(read = 0) AS unreadable"),
    )
    seats = membership.filter("member_id IS NOT NULL")
    daily_seats = daily_counts(
        seats, "member_id", settings.scope_start, settings.calendar_end
    )
    count_cols = ("roll_calls", "took_part", "not_voted", "unreadable")
    return (
        daily_seats.withColumnRenamed("day", "decided_on")
        .join(
            filter_to_calendar(daily_roll_calls, "decided_on", settings), "decided_on"
        )
        .join(daily_attendance, ["decided_on", "member_id"], "left")
        .groupBy("term_id", "member_id")
        .agg(*(total(name).alias(name) for name in count_cols))
        .withColumn("unrecorded", F.expr(" - ".join(count_cols)))
    )


def cluster_members_by_votes(
    member_votes: DataFrame, settings: Settings, k: int = 4
) -> DataFrame:
    """Group each term's members into `k` clusters using only their roll-call votes."""
    vote_matrix = build_vote_vectors(
        filter_for_against_votes(member_votes, settings),
        "term_id",
        "decision_id",
        "member_id",
    )
    return cluster_voters(vote_matrix, "term_id", k).withColumnRenamed(
        "voter", "member_id"
    )
