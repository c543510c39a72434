"""Detect model restatements caused by corrections to source records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.times import local_date
from hemicycle.operators.intervals import interval_lookup
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.versions import daily_versions


def find_restated_outcomes(
    previous: DataFrame, current: DataFrame, cutoff: date
) -> DataFrame:
    """Diff two builds of `mart_outcomes_monthly` for months starting before `cutoff`."""
    keys = ["term_id", "month_start", "case_type"]
    previous = previous.toDF(*keys, "accepted_then", "rejected_then")
    current = current.toDF(*keys, "accepted_now", "rejected_now")
    combined = previous.unionByName(current, allowMissingColumns=True).filter(
        F.col("month_start") < cutoff
    )
    counts = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined.columns[len(keys) :]
    )
    return (
        combined.groupBy(*keys)
        .agg(*counts)
        .filter("accepted_then != accepted_now OR rejected_then != rejected_now")
    )


def build_point_in_time_membership(
    assignment_log: DataFrame, seat_log: DataFrame, zone: str
) -> DataFrame:
    """Build party membership date intervals using only the record versions known on each day.

    Each interval is the intersection of three periods: the assignment's valid time, the
    transaction time of the assignment version, and the transaction time of the seat version.
    """
    assignments = daily_versions(assignment_log, zone).filter("van IS NOT NULL")
    seats = daily_versions(seat_log, zone).selectExpr(
        "id AS fractie_zetel_id",
        "fractie_id",
        "known_from AS seat_from",
        "known_until AS seat_until",
    )
    return lookup_join(assignments, seats, "fractie_zetel_id").select(
        F.col("persoon_id").alias("member_id"),
        F.col("fractie_id").alias("known_party_id"),
        F.greatest(local_date("van", zone), "known_from", "seat_from").alias(
            "valid_from"
        ),
        F.least(local_date("tot_en_met", zone), "known_until", "seat_until").alias(
            "valid_until"
        ),
    )


def compare_vote_affiliations(
    member_votes: DataFrame, membership: DataFrame, as_of_membership: DataFrame
) -> DataFrame:
    """For each vote, compare the member's party as currently known and as known on that date."""
    votes = member_votes.select("vote_id", "member_id", "decided_on")
    seats = membership.withColumnRenamed("party_id", "seat_party_id")
    intervals = seats.unionByName(as_of_membership, allowMissingColumns=True)
    party_columns = ("seat_party_id", "known_party_id")
    with_parties = interval_lookup(
        votes, intervals, "member_id", "decided_on", *party_columns
    )
    return with_parties.selectExpr(
        "*", "NOT (known_party_id <=> seat_party_id) AS revised"
    )
