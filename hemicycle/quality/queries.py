"""Named queries that run the data quality checks on an extract.

For checks that only return counts, use `suite.failing_rows` to get the failing rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.operators import assertions
from hemicycle.plans.models import Models
from hemicycle.plans.schemas import MARTS, STAGING
from hemicycle.quality import columns, rules, suite
from hemicycle.settings import PINNED_SETTINGS
from hemicycle.sources.warehouse import Warehouse

# Checking all keys reads each of these models for its own key and again for downstream models.
_KEYED_UPSTREAM_MODELS = (
    *STAGING,
    "decisions_in_scope",
    "bridge_party_membership",
    "fct_party_vote",
)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate values in primary keys and natural keys."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    models.compute_shared(
        ("abbreviation", "member_number", "number"), *_KEYED_UPSTREAM_MODELS
    )
    return assertions.duplicate_values(
        models, columns.PRIMARY_KEYS + columns.NATURAL_KEYS
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column. Primary keys are listed only if they contain nulls."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    detail_cols = ("vote", "party_size", "abbreviation", "name_nl", *columns.NAME_PARTS)
    models.compute_shared(detail_cols, *_KEYED_UPSTREAM_MODELS)
    counts = assertions.null_counts(
        models, columns.REQUIRED_COLUMNS + columns.PRIMARY_KEYS
    )
    is_required = F.concat_ws(".", "model", "column_name").isin(
        *columns.REQUIRED_COLUMNS
    )
    return counts.filter(is_required | (F.col("failures") > 0))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes outside the accepted values, in both translated and source columns."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    detail_cols = ("vote", "vote_nl", "vote_method", "outcome")
    models.compute_shared(detail_cols, "stg_votes", "decisions_in_scope")
    return assertions.unaccepted_values(
        models, columns.MODEL_CODES | columns.SOURCE_CODES
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned references for each foreign key in the star schema."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    reused_models = ("stg_votes", "stg_cases", "stg_case_actors")
    models.compute_shared(
        (), *reused_models, "decisions_in_scope", "bridge_party_membership"
    )
    return assertions.orphan_counts(models, columns.FOREIGN_KEYS)


def check_one_vote_per_party(spark: SparkSession, folder: str) -> DataFrame:
    """Find parties with duplicate votes on a decision, by party ID and by abbreviation."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS).compute_once(
        "fct_party_vote"
    )
    duplicates_by_id = rules.duplicate_votes(models.fct_party_vote, "party_id")
    duplicates_by_abbreviation = rules.duplicate_votes(
        models.int_party_votes_keyed, "party"
    )
    return duplicates_by_id.selectExpr("'record' AS level", "*").unionByName(
        duplicates_by_abbreviation.selectExpr("'abbreviation' AS level", "*")
    )


def check_party_seats_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Find decisions whose party votes total more seats than the chamber has."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return rules.decisions_exceeding_seats(
        models.fct_party_vote, PINNED_SETTINGS.house_seats
    )


def check_roll_call_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Find roll calls with more votes than seats or with duplicate votes by a member."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return rules.invalid_roll_calls(models.member_votes, PINNED_SETTINGS.house_seats)


def check_actor_has_case(spark: SparkSession, folder: str) -> DataFrame:
    """Find submitters and co-signers whose case is deleted or not yet loaded."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return rules.signers_without_case(models.stg_case_actors, models.stg_cases)


def check_member_has_seat(spark: SparkSession, folder: str) -> DataFrame:
    """Find votes by members with no known seat on the decision date."""
    return rules.votes_without_seat(
        Models.of_extract(spark, folder, PINNED_SETTINGS).fct_member_vote
    )


def check_party_active(spark: SparkSession, folder: str) -> DataFrame:
    """Find votes recorded under a party record that was no longer active."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return rules.votes_of_closed_parties(models.fct_party_vote, models.dim_party)


def check_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run all build checks, write the summary table and read it back."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    models.compute_shared(suite.DETAILS).compute_once(*MARTS)
    summary = suite.summary_table(Warehouse.temporary(spark))
    summary.replace(suite.run_checks(models))
    return summary.read()
