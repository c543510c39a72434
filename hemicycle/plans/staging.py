"""Staging models: the current rows of each change log, with English column names."""

from pyspark.sql import DataFrame

from hemicycle.functions.text import recode
from hemicycle.operators.versions import current_rows
from hemicycle.plans.codes import VOTES


def stg_votes(log: DataFrame, *, rarely_revised: bool = False) -> DataFrame:
    """Stage party votes and member votes (the rows where `member_id` is set)."""
    votes = current_rows(log, rarely_revised=rarely_revised)
    return votes.withColumn("vote", recode("soort", VOTES)).selectExpr(
        "id AS vote_id",
        "besluit_id AS decision_id",
        "persoon_id AS member_id",
        "fractie_id AS party_id",
        "vote",
        "soort AS vote_nl",
        "fractie_grootte AS party_size",
        "actor_naam AS actor_name",
        "actor_fractie AS actor_party",
        "vergissing AS is_mistake",
        "source_updated",
    )


def stg_decisions(log: DataFrame) -> DataFrame:
    """Stage decisions. Each references one agenda item and any number of cases."""
    return _build_staging_table(
        log,
        decision_id="id",
        agenda_item_id="agendapunt_id",
        vote_method_nl="stemmings_soort",
        decision_type_nl="besluit_soort",
        decision_text="besluit_tekst",
        remark="opmerking",
        status="status",
        position_in_agenda_item="agendapunt_zaak_besluit_volgorde",
        case_ids="zaak_ids",
    )


def stg_agenda_items(log: DataFrame) -> DataFrame:
    """Stage the agenda items of each sitting."""
    return _build_staging_table(
        log,
        agenda_item_id="id",
        sitting_id="activiteit_id",
        number="nummer",
        subject="onderwerp",
        starts_at="aanvangstijd",
        ends_at="eindtijd",
        position="volgorde",
        section="rubriek",
        status="status",
    )


def stg_sittings(log: DataFrame) -> DataFrame:
    """Stage sittings, which provide the date for decisions and votes."""
    return _build_staging_table(
        log,
        sitting_id="id",
        sitting_type_nl="soort",
        number="nummer",
        subject="onderwerp",
        date_kind="datum_soort",
        sitting_at="datum",
        starts_at="aanvangstijd",
        ends_at="eindtijd",
        is_closed_session="besloten",
        status="status",
        parliamentary_year="vergaderjaar",
        chamber="kamer",
        lead_committee="voortouwnaam",
        lead_committee_abbreviation="voortouwafkorting",
    )


def stg_cases(log: DataFrame) -> DataFrame:
    """Stage motions, amendments, bills and other cases."""
    return _build_staging_table(
        log,
        case_id="id",
        number="nummer",
        case_type_nl="soort",
        title="titel",
        citation_title="citeertitel",
        status="status",
        subject="onderwerp",
        started_at="gestart_op",
        organisation="organisatie",
        parliamentary_year="vergaderjaar",
        sequence_number="volgnummer",
        is_closed="afgedaan",
        current_stage="huidige_behandelstatus",
    )


def stg_case_actors(log: DataFrame, *, rarely_revised: bool = False) -> DataFrame:
    """Stage the roles of members, parties and committees in each case."""
    return _build_staging_table(
        log,
        rarely_revised=rarely_revised,
        case_actor_id="id",
        case_id="zaak_id",
        member_id="persoon_id",
        party_id="fractie_id",
        committee_id="commissie_id",
        actor_name="actor_naam",
        actor_party="actor_fractie",
        actor_abbreviation="actor_afkorting",
        actor_role="functie",
        relation_nl="relatie",
    )


def stg_members(log: DataFrame) -> DataFrame:
    """Stage person records, including the many that are empty."""
    return _build_staging_table(
        log,
        member_id="id",
        member_number="nummer",
        initials="initialen",
        first_name="roepnaam",
        surname_prefix="tussenvoegsel",
        surname="achternaam",
        current_role="functie",
        party_label="fractielabel",
    )


def stg_parties(log: DataFrame) -> DataFrame:
    """Stage party records. A party that left parliament and returned has two records."""
    return _build_staging_table(
        log,
        party_id="id",
        party_number="nummer",
        abbreviation="afkorting",
        name_nl="naam_nl",
        name_en="naam_en",
        seats="aantal_zetels",
        active_from="datum_actief",
        active_until="datum_inactief",
    )


def stg_party_seats(log: DataFrame) -> DataFrame:
    """Stage the seats held by each party."""
    return _build_staging_table(
        log, seat_id="id", party_id="fractie_id", weight="gewicht"
    )


def stg_seat_assignments(log: DataFrame) -> DataFrame:
    """Stage member-to-seat assignments with their validity periods."""
    return _build_staging_table(
        log,
        assignment_id="id",
        seat_id="fractie_zetel_id",
        member_id="persoon_id",
        seat_role="functie",
        valid_from="van",
        valid_until="tot_en_met",
    )


def _build_staging_table(
    log: DataFrame, *, rarely_revised: bool = False, **column_map: str
) -> DataFrame:
    exprs = (f"{source} AS {target}" for target, source in column_map.items())
    return current_rows(log, rarely_revised=rarely_revised).selectExpr(
        *exprs, "source_updated"
    )
