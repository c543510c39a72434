"""Models grouped by layer, with schema contracts for the core models and marts."""

from hemicycle import entities
from hemicycle.plans.calendar import TERM_SCHEMA

STAGING = {
    "stg_votes": entities.VOTE,
    "stg_decisions": entities.DECISION,
    "stg_agenda_items": entities.AGENDA_ITEM,
    "stg_sittings": entities.SITTING,
    "stg_cases": entities.CASE,
    "stg_case_actors": entities.CASE_ACTOR,
    "stg_members": entities.PERSON,
    "stg_parties": entities.PARTY,
    "stg_party_seats": entities.SEAT,
    "stg_seat_assignments": entities.ASSIGNMENT,
}

CORE = {
    "dim_term": TERM_SCHEMA,
    "dim_date": """
        date_day date, year bigint, month bigint, iso_year bigint, iso_week bigint,
        iso_day_of_week bigint, is_weekend boolean, term_id bigint""",
    "dim_party": """
        party_id string, abbreviation string, name_nl string, name_en string, seats_now bigint,
        active_from date, active_until date""",
    "dim_member": """
        member_id string, member_number bigint, display_name string, surname string,
        party_label_now string, current_role string, has_source_profile boolean""",
    "dim_case": """
        case_id string, number string, case_type_nl string, case_type string, title string,
        subject string, status string, started_on date, parliamentary_year string,
        is_closed boolean, current_stage string""",
    "dim_decision": """
        decision_id string, agenda_item_id string, sitting_id string, decided_on date,
        parliamentary_year string, vote_method string, decision_type_nl string, outcome string,
        decision_text string, status string""",
    "bridge_party_membership": """
        assignment_id string, member_id string, party_id string, seat_role string,
        valid_from date, valid_until date""",
    "bridge_decision_case": "decision_id string, case_id string",
    "bridge_case_submitter": """
        case_actor_id string, case_id string, member_id string, party_id string,
        actor_name string, actor_party string, relation string""",
    "fct_party_vote": """
        vote_id string, decision_id string, party_id string, decided_on date, vote string,
        party_size bigint, is_mistake boolean""",
    "fct_member_vote": """
        vote_id string, decision_id string, member_id string, party_id string,
        seat_party_id string, decided_on date, vote string, is_mistake boolean""",
    "int_party_votes_keyed": """
        vote_id string, decision_id string, term_id bigint, month_start date, party string,
        vote string, party_size bigint, is_mistake boolean""",
}

MARTS = {
    "mart_party_agreement": """
        term_id bigint, month_start date, party_a string, party_b string,
        decisions_both_voted bigint, decisions_same_vote bigint""",
    "mart_party_participation": """
        term_id bigint, month_start date, party string, decisions bigint, took_part bigint,
        not_voted bigint, declared_mistakes bigint, seats bigint""",
    "mart_outcomes_monthly": """
        term_id bigint, month_start date, case_type string, accepted bigint, rejected bigint""",
    "mart_outcomes_by_submitter": """
        term_id bigint, submitter_party string, case_type string, accepted bigint,
        rejected bigint""",
    "mart_overview": """
        decisions_voted bigint, party_votes bigint, roll_call_decisions bigint,
        member_votes bigint, first_vote_on date, last_vote_on date,
        latest_source_change_on date""",
}

LAYERS = {"staging": STAGING, "core": CORE, "marts": MARTS}
