"""Column-level constraints on the models."""

from hemicycle.plans import codes

# Columns used to build a member's `display_name`.
NAME_PARTS = ("first_name", "initials", "surname_prefix", "surname", "actor_name")

# Must be unique and non-null.
PRIMARY_KEYS = (
    "stg_votes.vote_id",
    "stg_decisions.decision_id",
    "stg_agenda_items.agenda_item_id",
    "stg_sittings.sitting_id",
    "stg_cases.case_id",
    "stg_case_actors.case_actor_id",
    "stg_members.member_id",
    "stg_parties.party_id",
    "stg_party_seats.seat_id",
    "stg_seat_assignments.assignment_id",
    "dim_term.term_id",
    "dim_date.date_day",
    "dim_party.party_id",
    "dim_member.member_id",
    "dim_case.case_id",
    "dim_decision.decision_id",
    "bridge_party_membership.assignment_id",
    "bridge_case_submitter.case_actor_id",
    "fct_party_vote.vote_id",
    "fct_member_vote.vote_id",
    "int_party_votes_keyed.vote_id",
)

# Users treat these as keys, but the source contains duplicates. They never fail a build.
NATURAL_KEYS = ("dim_party.abbreviation", "dim_member.member_number", "dim_case.number")

# Must be non-null, although they are nullable in the source.
REQUIRED_COLUMNS = (
    "stg_votes.vote",
    "dim_member.display_name",
    "bridge_party_membership.member_id",
    "bridge_party_membership.party_id",
    "bridge_party_membership.valid_from",
    "bridge_decision_case.case_id",
    "fct_party_vote.party_id",
    "fct_party_vote.vote",
    "fct_party_vote.party_size",
    "fct_member_vote.vote",
    "int_party_votes_keyed.party",
    "mart_party_participation.party",
)

# Non-null by construction.
DERIVED_COLUMNS = (
    "dim_member.has_source_profile",
    "dim_decision.agenda_item_id",
    "dim_decision.sitting_id",
    "dim_decision.decided_on",
    "bridge_decision_case.decision_id",
    "bridge_case_submitter.case_id",
    "bridge_case_submitter.relation",
    "fct_party_vote.decision_id",
    "fct_party_vote.decided_on",
    "fct_member_vote.decision_id",
    "fct_member_vote.member_id",
    "fct_member_vote.decided_on",
    "int_party_votes_keyed.term_id",
    "mart_party_agreement.term_id",
    "mart_party_agreement.month_start",
    "mart_party_agreement.party_a",
    "mart_party_agreement.party_b",
    "mart_party_agreement.decisions_both_voted",
    "mart_party_agreement.decisions_same_vote",
    "mart_party_participation.term_id",
    "mart_party_participation.month_start",
    "mart_outcomes_monthly.month_start",
    "mart_outcomes_monthly.case_type",
    "mart_outcomes_by_submitter.submitter_party",
    "mart_outcomes_by_submitter.case_type",
)

NOT_NULL_COLUMNS = PRIMARY_KEYS + REQUIRED_COLUMNS + DERIVED_COLUMNS

MODEL_CODES = {
    "dim_case.case_type": [*codes.CASE_TYPES.values(), codes.OTHER_CASE_TYPE],
    "dim_decision.vote_method": codes.VOTE_METHODS.values(),
    "dim_decision.outcome": codes.OUTCOME_PREFIXES.values(),
    "bridge_case_submitter.relation": codes.SIGNING_RELATIONS.values(),
    "fct_party_vote.vote": codes.VOTES.values(),
    "fct_member_vote.vote": codes.VOTES.values(),
}

# Unlisted source codes map to null. These checks explain those nulls and never fail a build.
SOURCE_CODES = {
    "stg_votes.vote_nl": codes.VOTES.keys(),
    "stg_decisions.vote_method_nl": codes.VOTE_METHODS.keys(),
}

FOREIGN_KEYS = {
    "bridge_party_membership.member_id": "dim_member.member_id",
    "bridge_party_membership.party_id": "dim_party.party_id",
    "bridge_decision_case.decision_id": "dim_decision.decision_id",
    "bridge_decision_case.case_id": "dim_case.case_id",
    "bridge_case_submitter.case_id": "dim_case.case_id",
    "bridge_case_submitter.member_id": "dim_member.member_id",
    "bridge_case_submitter.party_id": "dim_party.party_id",
    "fct_party_vote.decision_id": "dim_decision.decision_id",
    "fct_party_vote.party_id": "dim_party.party_id",
    "fct_member_vote.decision_id": "dim_decision.decision_id",
    "fct_member_vote.member_id": "dim_member.member_id",
    "fct_member_vote.party_id": "dim_party.party_id",
    "fct_member_vote.seat_party_id": "dim_party.party_id",
    "dim_decision.decided_on": "dim_date.date_day",
    "dim_date.term_id": "dim_term.term_id",
}
