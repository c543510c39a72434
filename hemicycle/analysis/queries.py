"""Named queries that run the analyses on an extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hemicycle.analysis import (
    cases,
    coalitions,
    decisions,
    members,
    parties,
    predictions,
)
from hemicycle.analysis.ideal_points import estimate_ideal_points
from hemicycle.plans.models import Models
from hemicycle.report.tables import term_agreement, term_participation
from hemicycle.settings import PINNED_SETTINGS

PREDICTION_START_DATE = date(2025, 1, 1)


def decision_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Tally the seats for and against each decision and compare with its recorded outcome."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return decisions.tally_decisions(models.stg_votes, models.dim_decision)


def member_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise voting agreement between members, per term."""
    return members.member_agreement(
        Models.of_extract(spark, folder, PINNED_SETTINGS).member_votes, PINNED_SETTINGS
    )


def member_dissent(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often members voted against their party's majority, per term."""
    return members.compute_member_dissent(
        Models.of_extract(spark, folder, PINNED_SETTINGS).fct_member_vote,
        PINNED_SETTINGS,
    )


def membership_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return continuous party membership intervals with the number of votes cast in each."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    intervals = members.membership_spells(models.bridge_party_membership)
    return members.count_votes_per_interval(intervals, models.member_votes)


def roll_call_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Count the roll calls held while each member had a seat, including those missing their vote."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    models.compute_shared(["vote_method"], "decisions_in_scope")
    membership = models.bridge_party_membership
    return members.compute_roll_call_attendance(
        models.member_votes, models.dim_decision, membership, PINNED_SETTINGS
    )


def party_seats_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count each party's seats per day and compare with the party size reported on its votes."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    intervals = members.membership_spells(models.bridge_party_membership)
    return parties.party_seats_daily(intervals, models.fct_party_vote, PINNED_SETTINGS)


def cosigning_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and accepted cases per term, submitting party and co-signing party."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    signers = models.bridge_case_submitter
    return cases.cosigning_parties(
        signers, models.dim_case, models.case_links, PINNED_SETTINGS
    )


def case_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build each case's timeline from its start date to its latest outcome."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    links = cases.distinct_case_links(models.decisions_in_scope)
    return cases.build_case_timeline(models.dim_case, links)


def linked_case_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group cases that are linked by shared decisions, directly or transitively."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    links = cases.distinct_case_links(models.decisions_in_scope)
    return cases.group_linked_cases(models.stg_cases, links)


def voting_blocs(spark: SparkSession, folder: str) -> DataFrame:
    """Group each term's parties into blocs connected by high voting agreement."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS).compute_once(
        "int_party_votes_keyed"
    )
    return parties.find_voting_blocs(
        term_agreement(models.mart_party_agreement, PINNED_SETTINGS.min_shared),
        term_participation(models.mart_party_participation),
        PINNED_SETTINGS.min_shared,
    )


def voting_coalitions(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of parties that frequently support the same decisions, and count how many passed."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    models.compute_shared(["outcome"], "decisions_in_scope")
    return coalitions.find_voting_coalitions(
        models.int_party_votes_keyed, models.dim_decision
    )


def party_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Project each term's parties onto the first two principal axes of their votes."""
    return parties.compute_party_axes(
        Models.of_extract(spark, folder, PINNED_SETTINGS).int_party_votes_keyed
    )


def member_vote_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group each term's members into four clusters by their roll-call votes."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return members.cluster_members_by_votes(models.member_votes, PINNED_SETTINGS)


def member_ideal_points(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate members' 2D ideal points jointly across all terms, with standard errors."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return estimate_ideal_points(
        members.filter_for_against_votes(models.fct_member_vote, PINNED_SETTINGS)
    )


def motion_outcome_model(
    spark: SparkSession, folder: str, since: date = PREDICTION_START_DATE
) -> DataFrame:
    """Predict acceptance probabilities for motions from `since` onward, training on earlier ones."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    links = cases.distinct_case_links(models.decisions_in_scope)
    return predictions.predict_motion_outcomes(
        links, models.dim_case, models.bridge_case_submitter, since
    )


def party_vote_model(
    spark: SparkSession, folder: str, since: date = PREDICTION_START_DATE
) -> DataFrame:
    """Predict each party vote's `for` probability from `since` onward, given other parties' votes."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return predictions.party_votes(models.int_party_votes_keyed, since)
