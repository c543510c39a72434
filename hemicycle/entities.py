"""The ten source entities and the schemas of their change logs.

Each schema is an allowlist: a field that is not declared here is never written to a log.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from hemicycle.functions.text import normalize_name

# Every change log starts with these metadata columns.
LOG_COLUMNS = {
    "id": "string",
    "deleted": "boolean",
    "source_updated": "timestamp",
    "api_updated": "timestamp",
    "resume_token": "bigint",
    "origin": "string",
    "batch_id": "string",
    "loaded_at": "timestamp",
}

# Name prefix of all entities that describe a person.
PERSONAL_PREFIX = "Persoon"

# PII fields that the source publishes but that are unrelated to a person's public role.
PRIVATE_FIELDS = (
    "voornamen",
    "geslacht",
    "geboortedatum",
    "geboorteplaats",
    "geboorteland",
    "overlijdensdatum",
    "overlijdensplaats",
    "woonplaats",
    "land",
)


@dataclass(frozen=True, eq=False)
class Entity:
    """A source record type: its API name, change log table and entity-specific column types.

    A column `x_id` is a foreign key to `x`, and a column `x_ids` is an array of such keys.
    """

    name: str
    table: str
    columns: Mapping[str, str]

    def __post_init__(self) -> None:
        pii_columns = [
            name for name in self.columns if normalize_name(name) in PRIVATE_FIELDS
        ]
        if pii_columns and self.name.startswith(PERSONAL_PREFIX):
            raise ValueError(
                f"{self.name} may not hold private fields: {', '.join(pii_columns)}"
            )

    @property
    def log_columns(self) -> dict[str, str]:
        return {**LOG_COLUMNS, **self.columns}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.log_columns.items()
        )


VOTE = Entity(
    "Stemming",
    "stemming_changes",
    {
        "besluit_id": "string",
        "soort": "string",
        "fractie_grootte": "bigint",
        "actor_naam": "string",
        "actor_fractie": "string",
        "vergissing": "boolean",
        "persoon_id": "string",
        "fractie_id": "string",
    },
)
DECISION = Entity(
    "Besluit",
    "besluit_changes",
    {
        "agendapunt_id": "string",
        "stemmings_soort": "string",
        "besluit_soort": "string",
        "besluit_tekst": "string",
        "opmerking": "string",
        "status": "string",
        "agendapunt_zaak_besluit_volgorde": "bigint",
        "zaak_ids": "array<string>",
    },
)
AGENDA_ITEM = Entity(
    "Agendapunt",
    "agendapunt_changes",
    {
        "activiteit_id": "string",
        "nummer": "string",
        "onderwerp": "string",
        "aanvangstijd": "timestamp",
        "eindtijd": "timestamp",
        "volgorde": "bigint",
        "rubriek": "string",
        "status": "string",
    },
)
SITTING = Entity(
    "Activiteit",
    "activiteit_changes",
    {
        "soort": "string",
        "nummer": "string",
        "onderwerp": "string",
        "datum_soort": "string",
        "datum": "timestamp",
        "aanvangstijd": "timestamp",
        "eindtijd": "timestamp",
        "besloten": "boolean",
        "status": "string",
        "vergaderjaar": "string",
        "kamer": "string",
        "voortouwnaam": "string",
        "voortouwafkorting": "string",
    },
)
CASE = Entity(
    "Zaak",
    "zaak_changes",
    {
        "nummer": "string",
        "soort": "string",
        "titel": "string",
        "citeertitel": "string",
        "status": "string",
        "onderwerp": "string",
        "gestart_op": "timestamp",
        "organisatie": "string",
        "vergaderjaar": "string",
        "volgnummer": "bigint",
        "afgedaan": "boolean",
        "huidige_behandelstatus": "string",
    },
)
CASE_ACTOR = Entity(
    "ZaakActor",
    "zaak_actor_changes",
    {
        "zaak_id": "string",
        "actor_naam": "string",
        "actor_fractie": "string",
        "actor_afkorting": "string",
        "functie": "string",
        "relatie": "string",
        "persoon_id": "string",
        "fractie_id": "string",
        "commissie_id": "string",
    },
)
PERSON = Entity(
    "Persoon",
    "persoon_changes",
    {
        "nummer": "bigint",
        "initialen": "string",
        "roepnaam": "string",
        "tussenvoegsel": "string",
        "achternaam": "string",
        "functie": "string",
        "fractielabel": "string",
    },
)
PARTY = Entity(
    "Fractie",
    "fractie_changes",
    {
        "nummer": "bigint",
        "afkorting": "string",
        "naam_nl": "string",
        "naam_en": "string",
        "aantal_zetels": "bigint",
        "datum_actief": "timestamp",
        "datum_inactief": "timestamp",
    },
)
SEAT = Entity(
    "FractieZetel",
    "fractie_zetel_changes",
    {"fractie_id": "string", "gewicht": "bigint"},
)
ASSIGNMENT = Entity(
    "FractieZetelPersoon",
    "fractie_zetel_persoon_changes",
    {
        "fractie_zetel_id": "string",
        "persoon_id": "string",
        "functie": "string",
        "van": "timestamp",
        "tot_en_met": "timestamp",
    },
)

ENTITIES = (
    VOTE,
    DECISION,
    AGENDA_ITEM,
    SITTING,
    CASE,
    CASE_ACTOR,
    PERSON,
    PARTY,
    SEAT,
    ASSIGNMENT,
)
