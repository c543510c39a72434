"""Verify that each data quality check detects an injected error."""

import pytest
from pyspark.sql import functions as F

from hemicycle.plans.models import Models
from hemicycle.quality import rules
from hemicycle.quality.publishing import validate_and_publish
from hemicycle.quality.suite import failing_rows, run_checks
from hemicycle.settings import PINNED_SETTINGS
from tests.builders import utc, log_row, write_extract
from tests.compare import sorted_tuples
from tests.house import house_logs, party_vote


@pytest.fixture
def house_with(spark, tmp_path):
    def build_models(**extra_rows):
        logs = {
            table: rows + extra_rows.get(table, [])
            for table, rows in house_logs().items()
        }
        return Models.of_extract(
            spark, write_extract(tmp_path, **logs), PINNED_SETTINGS
        ).compute_shared()

    return build_models


def collect_check_results(models):
    summary_df = run_checks(models)
    failure_counts = dict(
        sorted_tuples(summary_df.filter("status != 'pass'"), "check_name", "failures")
    )
    return failure_counts, summary_df.first().build_ok


def test_warnings_alone_do_not_fail_the_build(house_with):
    models = house_with(
        zaak_actor_changes=[log_row("stray", zaak_id="gone", relatie="Medeindiener")],
        fractie_zetel_persoon_changes=[log_row("sat", "2026-01-01", deleted=True)],
        fractie_changes=[
            log_row("C", token=1, afkorting="C", datum_inactief=utc("2026-05-12"))
        ],
    )
    expected_failures = {"actor_has_case": 1, "member_has_seat": 1, "party_active": 1}
    assert collect_check_results(models) == (expected_failures, True)


def test_source_data_errors_fail_the_build(house_with):
    models = house_with(
        stemming_changes=[
            {**party_vote("d1", "A", "Misschien"), "id": "again"},
            log_row(
                "twice",
                besluit_id="d2",
                persoon_id="m",
                fractie_id="gone",
                soort="Voor",
            ),
        ]
    )
    expected_failures = {
        "not_null": 2,
        "relationships": 1,
        "one_vote_per_party": 1,
        "one_vote_per_party_key": 1,
        "party_seats_fit": 1,
        "roll_call_fits": 1,
    }
    assert collect_check_results(models) == (expected_failures, False)
    assert sorted_tuples(
        failing_rows(models, "not_null", "stg_votes.vote"), "vote_id"
    ) == [("again",)]
    orphans_df = failing_rows(models, "relationships", "fct_member_vote.party_id")
    assert sorted_tuples(orphans_df, "vote_id") == [("twice",)]
    assert sorted_tuples(failing_rows(models, "party_seats_fit")) == [("d1", 230)]


def test_model_errors_fail_the_build(house_with):
    models = house_with()
    invalid_agreement_df = models.mart_party_agreement.withColumn(
        "decisions_same_vote", F.lit(9)
    )
    models.use(
        {
            "dim_term": models.dim_term.union(models.dim_term.limit(1)),
            "stg_sittings": models.stg_sittings.replace("s1", None),
            "dim_case": models.dim_case.replace("motion", "petition"),
            "mart_party_agreement": invalid_agreement_df,
            "mart_overview": models.mart_overview.limit(0),
        }
    )
    expected_failures = dict.fromkeys(
        ["unique", "not_null", "accepted_values", "single_row"], 1
    )
    expected_failures["agreement_counts"] = 4
    assert collect_check_results(models) == (expected_failures, False)


def test_signer_with_null_case_id_is_reported_only_if_dim_case_is_empty(house_with):
    models = house_with(zaak_actor_changes=[log_row("loose", relatie="Indiener")])
    assert rules.signers_without_case(models.stg_case_actors, models.dim_case).isEmpty()
    violations_df = rules.signers_without_case(
        models.stg_case_actors, models.dim_case.limit(0)
    )
    assert sorted_tuples(violations_df, "case_actor_id") == [
        ("a1",),
        ("a2",),
        ("loose",),
    ]


def test_only_candidate_with_matching_schema_is_published(spark, warehouse):
    table = warehouse.table("numbers", "id bigint")
    candidates = {"good": spark.range(2), "narrow": spark.sql("SELECT 7 AS id")}
    violations_df = validate_and_publish(table, candidates)
    assert sorted_tuples(violations_df) == [
        ("narrow", "id", "wrong_type", "bigint", "int")
    ]
    assert sorted_tuples(table.read()) == [(0,), (1,)]
