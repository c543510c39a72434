"""Select subsets of the logs by following foreign keys from sittings to votes, cases and persons."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.entities import (
    AGENDA_ITEM,
    ASSIGNMENT,
    CASE,
    CASE_ACTOR,
    DECISION,
    ENTITIES,
    PERSON,
    SITTING,
    VOTE,
    Entity,
)
from hemicycle.functions.times import local_date
from hemicycle.operators.joins import lookup_join, union_all
from hemicycle.operators.versions import current_rows, log_rows_for_records
from hemicycle.session import run_concurrently
from hemicycle.settings import Settings
from hemicycle.sources.extract import LogReader
from hemicycle.sources.scratch import materialize


def snapshot_scope(read_log: LogReader, settings: Settings) -> dict[Entity, DataFrame]:
    """Return each entity's current rows within the snapshot scope.

    The scope includes sittings since midnight UTC on `scope_start` with their agenda items,
    decisions and votes; cases started since then or referenced by those decisions, with their
    actors; and all persons, parties and seats.
    """
    start = F.lit(datetime.combine(settings.scope_start, time(), UTC))
    rows = {entity: current_rows(read_log(entity)) for entity in ENTITIES}
    rows[SITTING] = rows[SITTING].filter(F.col("datum") >= start)
    rows[AGENDA_ITEM] = _filter_by_parents(
        rows[AGENDA_ITEM], "activiteit_id", rows[SITTING]
    )
    rows[DECISION] = _filter_by_parents(
        rows[DECISION], "agendapunt_id", rows[AGENDA_ITEM]
    )
    rows[VOTE] = _filter_by_parents(rows[VOTE], "besluit_id", rows[DECISION])
    referenced_cases = _get_referenced_case_ids(rows[DECISION]).withColumn(
        "cited", F.lit(True)
    )
    cases = rows[CASE].join(referenced_cases, "id", "left")
    rows[CASE] = cases.filter(F.col("cited") | (F.col("gestart_op") >= start)).drop(
        "cited"
    )
    rows[CASE_ACTOR] = _filter_by_parents(rows[CASE_ACTOR], "zaak_id", rows[CASE])
    return rows


def select_day_sample(
    read_log: LogReader, day: date, settings: Settings
) -> dict[Entity, DataFrame]:
    """Return the log rows for one sitting day and all related records.

    If any version of a record matches, all of its versions are included, so the sample resolves
    to the same current rows as the logs. The sample also includes all parties and seats, and the
    seat assignments active during or after the year of `scope_start`.
    """
    rows = {entity: read_log(entity) for entity in ENTITIES}

    def filter_logs(matches: dict[Entity, DataFrame]) -> None:
        """Filter logs to matching records and materialize them for the next step and the caller."""

        def filter_log(entity: Entity) -> tuple[Entity, DataFrame]:
            return entity, materialize(
                log_rows_for_records(rows[entity], matches[entity])
            )

        rows.update(run_concurrently(rows[SITTING].sparkSession, filter_log, matches))

    year_start = F.lit(datetime(settings.scope_start.year, 1, 1, tzinfo=UTC))
    is_recent = F.isnull("tot_en_met") | (F.greatest("van", "tot_en_met") >= year_start)
    is_sample_day = local_date("datum", settings.zone) == F.lit(day)
    filter_logs(
        {
            SITTING: rows[SITTING].filter(is_sample_day),
            ASSIGNMENT: rows[ASSIGNMENT].filter(is_recent),
        }
    )
    filter_logs(
        {
            AGENDA_ITEM: _filter_by_parents(
                rows[AGENDA_ITEM], "activiteit_id", rows[SITTING]
            )
        }
    )
    filter_logs(
        {
            DECISION: _filter_by_parents(
                rows[DECISION], "agendapunt_id", rows[AGENDA_ITEM]
            )
        }
    )
    referenced_cases = _get_referenced_case_ids(rows[DECISION])
    filter_logs(
        {
            VOTE: _filter_by_parents(rows[VOTE], "besluit_id", rows[DECISION]),
            CASE: referenced_cases,
            CASE_ACTOR: _filter_by_parents(
                rows[CASE_ACTOR], "zaak_id", referenced_cases
            ),
        }
    )
    person_ids = (
        rows[e].selectExpr("persoon_id AS id") for e in (ASSIGNMENT, VOTE, CASE_ACTOR)
    )
    filter_logs({PERSON: union_all(person_ids)})
    return rows


def _filter_by_parents(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    parent_ids = parents.selectExpr(f"id AS {foreign_key}").distinct()
    return lookup_join(children, parent_ids, foreign_key, "left_semi")


def _get_referenced_case_ids(decisions: DataFrame) -> DataFrame:
    return decisions.selectExpr("explode(zaak_ids) AS id").distinct()
