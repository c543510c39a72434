"""Business rules that span rows or models. Each returns the rows that violate it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join
from hemicycle.operators.repeats import find_duplicate_keys
from hemicycle.plans.codes import SIGNING_RELATIONS


def duplicate_votes(votes: DataFrame, party_col: str) -> DataFrame:
    """Find parties, identified by `party_col`, with multiple votes on one decision."""
    return find_duplicate_keys(votes, ["decision_id", party_col]).toDF(
        "decision_id", "party", "votes"
    )


def decisions_exceeding_seats(party_votes: DataFrame, house_seats: int) -> DataFrame:
    """Find decisions whose party votes total more seats than the chamber has."""
    seat_totals = party_votes.groupBy("decision_id").agg(
        F.sum("party_size").alias("seats")
    )
    return seat_totals.filter(f"seats > {house_seats}")


def invalid_roll_calls(member_votes: DataFrame, house_seats: int) -> DataFrame:
    """Find decisions with more member votes than seats or with duplicate votes by a member."""
    vote_counts = member_votes.groupBy("decision_id").agg(
        F.count("*").alias("votes"), F.count_distinct("member_id").alias("members")
    )
    return vote_counts.filter(f"votes > {house_seats} OR votes != members")


def signers_without_case(case_actors: DataFrame, cases: DataFrame) -> DataFrame:
    """Find submitters and co-signers whose case is deleted or not yet loaded.

    As with SQL's NOT IN, a signer with a null `case_id` is reported only if `cases` is empty.
    Unlike Spark's NOT IN, this does not broadcast the cases.
    """
    signers = case_actors.filter(F.col("relation_nl").isin(*SIGNING_RELATIONS))
    unmatched = lookup_join(signers, cases.select("case_id"), "case_id", "left_anti")
    no_cases = cases.agg(F.count("*")).scalar() == 0
    return unmatched.filter(F.isnotnull("case_id") | no_cases).select(
        "case_actor_id", "case_id", "relation_nl", "source_updated"
    )


def votes_without_seat(member_votes: DataFrame) -> DataFrame:
    """Find votes by members with no known seat on the decision date."""
    return member_votes.filter("seat_party_id IS NULL").select(
        "vote_id", "member_id", "decided_on"
    )


def votes_of_closed_parties(party_votes: DataFrame, parties: DataFrame) -> DataFrame:
    """Find votes dated after the last active day of their party record."""
    return (
        lookup_join(party_votes, parties, "party_id")
        .filter("active_until < decided_on")
        .select("vote_id", "abbreviation", "active_until", "decided_on")
    )


def invalid_agreement_counts(agreement: DataFrame) -> DataFrame:
    """Find party pairs that agreed on more decisions than they both voted on."""
    return agreement.filter("decisions_same_vote > decisions_both_voted")
