"""Seat-weighted vote tallies per decision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.plans.codes import VOTES


def sum_seats_by_vote(sign: str = "1") -> list[Column]:
    """Build a seat sum per vote type, counting 1 for a member and `party_size` for a party."""
    seats_expr = f"{sign} * if(member_id IS NULL, coalesce(party_size, 0), 1)"
    return [
        F.expr(f"sum(if(vote = '{v}', {seats_expr}, 0)) AS seats_{v}")
        for v in VOTES.values()
    ]


def tally_decisions(votes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Tally seats for each decision with votes and compare the result with the recorded outcome."""
    tally_expr = """
        CASE WHEN seats_for > seats_against THEN 'accepted'
        WHEN seats_for < seats_against THEN 'rejected' ELSE 'tied' END"""
    return (
        decisions.select("decision_id", "decided_on", "outcome")
        .join(votes.groupBy("decision_id").agg(*sum_seats_by_vote()), "decision_id")
        .withColumn("tally", F.expr(tally_expr))
        .withColumn("agrees", F.expr("tally = outcome"))
    )
