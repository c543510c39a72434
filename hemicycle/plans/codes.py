"""Mappings from Dutch source codes to the values used in the models."""

VOTES = {"Voor": "for", "Tegen": "against", "Niet deelgenomen": "not_voted"}

VOTE_METHODS = {
    "Met handopsteken": "show_of_hands",
    "Hoofdelijk": "roll_call",
    "Zonder stemming": "without_vote",
}

# A decision's outcome is derived from the prefix of its type.
OUTCOME_PREFIXES = {
    "Stemmen - aangenomen": "accepted",
    "Stemmen - verworpen": "rejected",
}

CASE_TYPES = {
    "Motie": "motion",
    "Amendement": "amendment",
    "Wetgeving": "bill",
    "Initiatiefwetgeving": "private_member_bill",
    "Begroting": "budget",
}
OTHER_CASE_TYPE = "other"

SIGNING_RELATIONS = {"Indiener": "submitter", "Medeindiener": "co_submitter"}
