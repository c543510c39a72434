"""A small, clean synthetic parliament: three parties vote on two motions across two months."""

from tests.builders import utc, log_row

BALLOTS = {
    ("d1", "A"): "Voor",
    ("d1", "B"): "Voor",
    ("d1", "C"): "Tegen",
    ("d2", "A"): "Tegen",
    ("d2", "B"): "Voor",
    ("d2", "C"): "Niet deelgenomen",
}
SEATS = {"A": 80, "B": 40, "C": 30}


def party_vote(decision: str, party: str, code: str, *rank, **overrides) -> dict:
    defaults = {
        "besluit_id": decision,
        "fractie_id": party,
        "fractie_grootte": SEATS[party],
    }
    return log_row(
        f"{decision}-{party}", *rank, **{**defaults, "soort": code, **overrides}
    )


def house_logs() -> dict[str, list[dict]]:
    return {
        "activiteit_changes": [
            log_row("s1", datum=utc("2026-05-12T12:00")),
            log_row("s2", datum=utc("2026-06-02T12:00")),
        ],
        "agendapunt_changes": [log_row(f"i{n}", activiteit_id=f"s{n}") for n in "12"],
        "besluit_changes": [
            log_row(
                f"d{n}",
                agendapunt_id=f"i{n}",
                besluit_soort=outcome,
                zaak_ids=[f"c{n}"],
            )
            for n, outcome in [(1, "Stemmen - aangenomen"), (2, "Stemmen - verworpen")]
        ],
        "zaak_changes": [log_row(f"c{n}", soort="Motie") for n in "12"],
        "zaak_actor_changes": [
            log_row(f"a{n}", zaak_id=f"c{n}", relatie="Indiener", actor_fractie="B")
            for n in "12"
        ],
        "fractie_changes": [log_row(party, afkorting=party) for party in SEATS],
        "persoon_changes": [log_row("m", achternaam="Proef")],
        "fractie_zetel_changes": [log_row("seat", fractie_id="A")],
        "fractie_zetel_persoon_changes": [
            log_row(
                "sat", fractie_zetel_id="seat", persoon_id="m", van=utc("2025-11-12")
            )
        ],
        "stemming_changes": [
            *(party_vote(*ballot, code) for ballot, code in BALLOTS.items()),
            log_row(
                "d2-m", besluit_id="d2", persoon_id="m", fractie_id="A", soort="Tegen"
            ),
        ],
    }
