"""Run all checks and summarize them in one table. Errors fail the build; warnings do not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.numbers import total
from hemicycle.operators import assertions
from hemicycle.plans import marts
from hemicycle.plans.models import Models
from hemicycle.quality import columns, rules
from hemicycle.session import run_concurrently
from hemicycle.sources.literals import literal_table
from hemicycle.sources.tables import Table
from hemicycle.sources.warehouse import Warehouse

SUMMARY_SCHEMA = "check_name string, severity string, failures bigint, status string, build_ok boolean"

# Known source data issues that the models work around.
WARNING_CHECKS = ("actor_has_case", "member_has_seat", "party_active")
# Columns that the checks read, directly or through the marts, in addition to the join keys.
DETAILS = marts.DETAIL_COLUMNS.union(
    columns.NAME_PARTS,
    (
        "display_name",
        "has_source_profile",
        "vote_method_nl",
        "vote_method",
        "active_until",
    ),
)


def failures_by_check(models: Models) -> dict[str, DataFrame]:
    """Return each check's result: one row per failure, or rows with a `failures` count."""
    seats = models.settings.house_seats
    return {
        "unique": assertions.duplicate_values(models, columns.PRIMARY_KEYS),
        "not_null": assertions.null_cells(models, columns.NOT_NULL_COLUMNS),
        "accepted_values": assertions.unaccepted_values(models, columns.MODEL_CODES),
        "relationships": assertions.orphan_counts(models, columns.FOREIGN_KEYS),
        "one_vote_per_party": rules.duplicate_votes(models.fct_party_vote, "party_id"),
        "one_vote_per_party_key": rules.duplicate_votes(
            models.int_party_votes_keyed, "party"
        ),
        "party_seats_fit": rules.decisions_exceeding_seats(
            models.fct_party_vote, seats
        ),
        "roll_call_fits": rules.invalid_roll_calls(models.fct_member_vote, seats),
        "agreement_counts": rules.invalid_agreement_counts(models.mart_party_agreement),
        "single_row": assertions.row_count_mismatch(models.mart_overview),
        "actor_has_case": rules.signers_without_case(
            models.stg_case_actors, models.dim_case
        ),
        "member_has_seat": rules.votes_without_seat(models.fct_member_vote),
        "party_active": rules.votes_of_closed_parties(
            models.fct_party_vote, models.dim_party
        ),
    }


def run_checks(models: Models) -> DataFrame:
    """Run every check, even if others find failures, and return its failure count and status."""
    checks = failures_by_check(models)
    counts = run_concurrently(models.spark, _count_failures, checks.values())
    results = []
    for name, failure_count in zip(checks, counts):
        severity = "warn" if name in WARNING_CHECKS else "error"
        results.append(
            (name, severity, failure_count, severity if failure_count else "pass")
        )
    build_ok = all(status != "error" for *_, status in results)
    return literal_table(
        models.spark, [(*row, build_ok) for row in results], SUMMARY_SCHEMA
    )


def summary_table(warehouse: Warehouse) -> Table:
    """Return the warehouse table that stores the latest check results."""
    return warehouse.table("results/check_summary", SUMMARY_SCHEMA)


def failing_rows(models: Models, check: str, column: str | None = None) -> DataFrame:
    """Return the failures of one check.

    For `not_null` and `relationships`, pass `column` to get the failing rows of its model.
    """
    if column is None:
        return failures_by_check(models)[check]
    if check == "not_null":
        return assertions.null_rows(models, column)
    if check == "relationships":
        return assertions.orphan_rows(models, column, columns.FOREIGN_KEYS[column])
    raise ValueError(f"the check {check} takes no column")


def _count_failures(found: DataFrame) -> int:
    count_expr = total("failures") if "failures" in found.columns else F.count("*")
    return found.agg(count_expr).first()[0]
