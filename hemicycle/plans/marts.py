"""The five marts. They store counts rather than ratios, so monthly rows roll up to terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.numbers import total
from hemicycle.functions.times import local_date
from hemicycle.operators.agreement import count_stances, pair_counts_by_item
from hemicycle.operators.joins import lookup_join
from hemicycle.plans.calendar import filter_to_calendar
from hemicycle.settings import Settings

MONTH = ("term_id", "month_start")
NO_PARTY = "no party recorded"
# Columns that the marts read from upstream models, in addition to the join keys.
DETAIL_COLUMNS = frozenset(
    """vote party_size is_mistake source_updated abbreviation name_nl decision_type_nl outcome
    case_type_nl relation actor_party""".split()
)


def party_stances(keyed_votes: DataFrame) -> DataFrame:
    """Count each party's votes for and against per decision."""
    return count_stances(keyed_votes, MONTH, "decision_id", "party")


def mart_party_agreement(stances: DataFrame) -> DataFrame:
    """Count how often each party pair both voted for or against, and agreed, per month."""
    return pair_counts_by_item(stances, MONTH).toDF(
        *MONTH, "party_a", "party_b", "decisions_both_voted", "decisions_same_vote"
    )


def mart_party_participation(keyed_votes: DataFrame) -> DataFrame:
    """Aggregate decision, participation and seat counts per month and party."""
    return keyed_votes.groupBy(*MONTH, "party").agg(
        F.expr("count(*) AS decisions"),
        F.expr("count_if(vote IN ('for', 'against')) AS took_part"),
        F.expr("count_if(vote = 'not_voted') AS not_voted"),
        F.expr("count_if(is_mistake) AS declared_mistakes"),
        F.expr("max(party_size) AS seats"),
    )


def mart_outcomes_monthly(
    links: DataFrame, cases: DataFrame, settings: Settings
) -> DataFrame:
    """Count outcomes per month and case type. A decision counts once per linked case."""
    with_type = lookup_join(
        _filter_decided(links, settings),
        cases.select("case_id", "case_type"),
        "case_id",
    )
    return with_type.groupBy(*MONTH, "case_type").agg(*_outcome_counts())


def mart_outcomes_by_submitter(
    links: DataFrame, cases: DataFrame, signers: DataFrame, settings: Settings
) -> DataFrame:
    """Count outcomes per term, party and case type. A case counts for each submitting party."""
    # Pre-aggregate per case so cases with many decisions don't fan out in the submitter join.
    per_case = (
        _filter_decided(links, settings)
        .groupBy("case_id", "term_id")
        .agg(*_outcome_counts())
    )
    with_type = per_case.join(cases.select("case_id", "case_type"), "case_id")
    submitter_parties = (
        signers.filter("relation = 'submitter'")
        .select(
            "case_id",
            F.coalesce("actor_party", F.lit(NO_PARTY)).alias("submitter_party"),
        )
        .distinct()
    )
    return (
        lookup_join(submitter_parties, with_type, "case_id")
        .groupBy("term_id", "submitter_party", "case_type")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    )


def mart_overview(
    votes: DataFrame, decisions: DataFrame, settings: Settings
) -> DataFrame:
    """Compute one row of summary counts and dates in a single pass over the staged votes."""
    per_decision = votes.groupBy("decision_id").agg(
        F.expr("count_if(member_id IS NULL) AS by_parties"),
        F.expr("count(member_id) AS by_members"),
        F.expr("max(source_updated) AS changed_at"),
    )
    joined = per_decision.join(
        decisions.select("decision_id", "decided_on"), "decision_id", "left"
    )
    has_party_votes = F.expr("decided_on IS NOT NULL AND by_parties > 0")
    is_roll_call = F.expr("decided_on IS NOT NULL AND by_members > 0")
    party_vote_date = F.when(has_party_votes, F.col("decided_on"))
    return joined.agg(
        F.count_if(has_party_votes).alias("decisions_voted"),
        total(F.when(has_party_votes, F.col("by_parties"))).alias("party_votes"),
        F.count_if(is_roll_call).alias("roll_call_decisions"),
        total(F.when(is_roll_call, F.col("by_members"))).alias("member_votes"),
        F.min(party_vote_date).alias("first_vote_on"),
        F.max(party_vote_date).alias("last_vote_on"),
        local_date(F.max("changed_at"), settings.zone).alias("latest_source_change_on"),
    )


def _filter_decided(links: DataFrame, settings: Settings) -> DataFrame:
    return filter_to_calendar(
        links.filter("outcome IS NOT NULL"), "decided_on", settings
    )


def _outcome_counts() -> list[Column]:
    return [
        F.expr(f"count_if(outcome = '{name}') AS {name}")
        for name in ("accepted", "rejected")
    ]
