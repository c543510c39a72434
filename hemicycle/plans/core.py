"""The star schema: dimensions, bridges and facts, built from staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.text import display_name, recode
from hemicycle.functions.times import local_date
from hemicycle.operators.intervals import interval_lookup
from hemicycle.operators.joins import lookup_join, union_all
from hemicycle.plans import codes
from hemicycle.plans.calendar import filter_to_calendar
from hemicycle.settings import Settings


def dim_party(parties_df: DataFrame, settings: Settings) -> DataFrame:
    """Build the party dimension, including closed and empty records, with local active dates."""
    return parties_df.select(
        "party_id",
        "abbreviation",
        "name_nl",
        "name_en",
        F.col("seats").alias("seats_now"),
        local_date("active_from", settings.zone).alias("active_from"),
        local_date("active_until", settings.zone).alias("active_until"),
    )


def dim_case(cases_df: DataFrame, settings: Settings) -> DataFrame:
    """Build the case dimension with English case types.

    All cases are kept, since one started before `scope_start` may be decided in scope.
    """
    return cases_df.select(
        "case_id",
        "number",
        "case_type_nl",
        recode("case_type_nl", codes.CASE_TYPES, codes.OTHER_CASE_TYPE).alias(
            "case_type"
        ),
        "title",
        "subject",
        "status",
        local_date("started_at", settings.zone).alias("started_on"),
        "parliamentary_year",
        "is_closed",
        "current_stage",
    )


def decisions_in_scope(
    decisions_df: DataFrame,
    agenda_items_df: DataFrame,
    sittings_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the `dim_decision` rows with their `case_ids` arrays.

    A decision takes its date from its sitting, and is in scope if that is on or after `scope_start`.
    """
    dated_sittings_df = sittings_df.select(
        "sitting_id",
        local_date("sitting_at", settings.zone).alias("decided_on"),
        "parliamentary_year",
    ).filter(f"decided_on >= DATE '{settings.scope_start}'")
    items_df = agenda_items_df.select("agenda_item_id", "sitting_id")
    dated_items_df = lookup_join(items_df, dated_sittings_df, "sitting_id")
    return lookup_join(decisions_df, dated_items_df, "agenda_item_id").select(
        "decision_id",
        "agenda_item_id",
        "sitting_id",
        "decided_on",
        "parliamentary_year",
        recode("vote_method_nl", codes.VOTE_METHODS).alias("vote_method"),
        "decision_type_nl",
        recode("decision_type_nl", codes.OUTCOME_PREFIXES, by_prefix=True).alias(
            "outcome"
        ),
        "decision_text",
        "status",
        "case_ids",
    )


def case_links(scoped_decisions_df: DataFrame) -> DataFrame:
    """Return `bridge_decision_case` rows with the decision date and outcome, to avoid a later join.

    Case IDs are neither deduplicated nor checked against the cases table.
    """
    return scoped_decisions_df.selectExpr(
        "decision_id", "explode(case_ids) AS case_id", "decided_on", "outcome"
    )


def bridge_case_submitter(case_actors_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Build the bridge from existing cases to their submitters and co-submitters."""
    submitters_df = case_actors_df.withColumn(
        "relation", recode("relation_nl", codes.SIGNING_RELATIONS)
    )
    submitters_df = submitters_df.filter("relation IS NOT NULL")
    return lookup_join(
        submitters_df, cases_df.select("case_id"), "case_id", "left_semi"
    ).select(
        "case_actor_id",
        "case_id",
        "member_id",
        "party_id",
        "actor_name",
        "actor_party",
        "relation",
    )


def bridge_party_membership(
    assignments_df: DataFrame, seats_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build the member-to-party bridge, excluding seat assignments that ended before `scope_start`."""
    return (
        lookup_join(assignments_df, seats_df.select("seat_id", "party_id"), "seat_id")
        .select(
            "assignment_id",
            "member_id",
            "party_id",
            "seat_role",
            local_date("valid_from", settings.zone).alias("valid_from"),
            local_date("valid_until", settings.zone).alias("valid_until"),
        )
        .filter(f"valid_until IS NULL OR valid_until >= DATE '{settings.scope_start}'")
    )


def member_mentions(
    membership_df: DataFrame, votes_df: DataFrame, case_actors_df: DataFrame
) -> DataFrame:
    """Return each member referenced by a seat, vote or case actor, with a fallback name if recorded."""
    mentions_df = union_all(
        [
            membership_df.selectExpr("member_id", "CAST(NULL AS string) AS actor_name"),
            votes_df.select("member_id", "actor_name"),
            case_actors_df.select("member_id", "actor_name"),
        ]
    )
    return (
        mentions_df.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(F.max("actor_name").alias("name_elsewhere"))
    )


def dim_member(members_df: DataFrame, mentions_df: DataFrame) -> DataFrame:
    """Build the dimension of members in `mentions_df`, using its fallback name for empty records."""
    name = display_name(
        "first_name", "initials", "surname_prefix", "surname", "name_elsewhere"
    )
    return members_df.join(mentions_df, "member_id").select(
        "member_id",
        "member_number",
        name.alias("display_name"),
        "surname",
        F.col("party_label").alias("party_label_now"),
        "current_role",
        F.isnotnull("surname").alias("has_source_profile"),
    )


def dated_votes(votes_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter staged votes to in-scope decisions and add `decided_on`."""
    return lookup_join(
        votes_df, decisions_df.select("decision_id", "decided_on"), "decision_id"
    )


def fct_party_vote(dated_votes_df: DataFrame) -> DataFrame:
    """Build the fact table of votes cast by a party on behalf of all its seats."""
    return dated_votes_df.filter("member_id IS NULL").select(
        "vote_id",
        "decision_id",
        "party_id",
        "decided_on",
        "vote",
        "party_size",
        "is_mistake",
    )


def member_votes(dated_votes_df: DataFrame) -> DataFrame:
    """Return `fct_member_vote` without `seat_party_id`, for queries that don't need the seat logs."""
    return dated_votes_df.filter("member_id IS NOT NULL").select(
        "vote_id",
        "decision_id",
        "member_id",
        "party_id",
        "decided_on",
        "vote",
        "is_mistake",
    )


def fct_member_vote(votes_df: DataFrame, membership_df: DataFrame) -> DataFrame:
    """Build the member vote fact table, adding the party whose seat the member held that day.

    The source attributes some votes to a closed party record, so `party_id` keeps the source value
    and `seat_party_id` is added as a separate column.
    """
    seats_df = membership_df.withColumnRenamed("party_id", "seat_party_id")
    return interval_lookup(
        votes_df, seats_df, "member_id", "decided_on", "seat_party_id"
    ).select(
        "vote_id",
        "decision_id",
        "member_id",
        "party_id",
        "seat_party_id",
        "decided_on",
        "vote",
        "is_mistake",
    )


def party_keys(parties_df: DataFrame) -> DataFrame:
    """Map each `party_id` to its reporting name. Records sharing a name are reported as one party."""
    return parties_df.selectExpr("party_id", "coalesce(abbreviation, name_nl) AS party")


def int_party_votes_keyed(
    party_votes_df: DataFrame, parties_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return party votes keyed by reporting name, term and month."""
    keyed_votes_df = lookup_join(party_votes_df, party_keys(parties_df), "party_id")
    return filter_to_calendar(keyed_votes_df, "decided_on", settings).select(
        "vote_id",
        "decision_id",
        "term_id",
        "month_start",
        "party",
        "vote",
        "party_size",
        "is_mistake",
    )
