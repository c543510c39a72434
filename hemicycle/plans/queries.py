"""Named queries that build the models from an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.times import local_date
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.versions import current_rows
from hemicycle.plans.models import Models
from hemicycle.plans.schemas import STAGING
from hemicycle.settings import PINNED_SETTINGS
from hemicycle.sources.extract import union_logs


def staging_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the current version of each record in the ten change logs.

    The full rows are registered as `stg_` temporary views for `spark.sql`.
    """
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    models.offer_views(*STAGING)
    return current_rows(union_logs(models.log), ("id", "entity")).drop(
        "deleted", "api_updated"
    )


def stg_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current votes with translated vote codes."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).stg_votes


def stg_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current decisions with their case IDs."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).stg_decisions


def stg_agenda_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current agenda items."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).stg_agenda_items


def stg_sittings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current sittings."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).stg_sittings


def stg_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current cases."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).stg_cases


def stg_case_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current case actors for all relation types."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).stg_case_actors


def stg_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current person records."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).stg_members


def stg_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current party records."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).stg_parties


def stg_party_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current party seats."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).stg_party_seats


def stg_seat_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current seat assignment records."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).stg_seat_assignments


def sitting_agenda(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current agenda item with its sitting, if any, and its decision count."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    items = models.stg_agenda_items.drop("source_updated")
    sitting_cols = (
        "sitting_type_nl",
        "sitting_at",
        "is_closed_session",
        "parliamentary_year",
        "chamber",
        "lead_committee",
    )
    sittings = models.stg_sittings.select("sitting_id", *sitting_cols)
    decision_counts = models.stg_decisions.groupBy("agenda_item_id").count()
    items_with_counts = items.join(decision_counts, "agenda_item_id", "left")
    return lookup_join(items_with_counts, sittings, "sitting_id", "left").select(
        *items.columns, *sitting_cols, F.coalesce("count", F.lit(0)).alias("decisions")
    )


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension with the ISO week, term and sitting count for each day."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    models.offer_views("dim_term")
    sitting_date = local_date("sitting_at", PINNED_SETTINGS.zone).alias("date_day")
    sitting_counts = models.stg_sittings.groupBy(sitting_date).agg(
        F.count("*").alias("sittings")
    )
    return models.dim_date.join(sitting_counts, "date_day", "left").fillna(
        0, ["sittings"]
    )


def dim_party(spark: SparkSession, folder: str) -> DataFrame:
    """Return party records with their active periods."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).dim_party


def dim_case(spark: SparkSession, folder: str) -> DataFrame:
    """Return cases with the case type translated to English."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).dim_case


def dim_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Return in-scope decisions with their date, vote method and outcome."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).dim_decision


def member_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person ID, known or not, on a seat, vote or case, with a name recorded there."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).member_mentions


def dim_member(spark: SparkSession, folder: str) -> DataFrame:
    """Return the people who held a seat, voted or acted on a case."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).dim_member


def bridge_party_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Return party memberships with their validity periods."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).bridge_party_membership


def bridge_decision_case(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links between in-scope decisions and their cases."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).bridge_decision_case


def bridge_case_submitter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the submitters and co-signers of each case."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).bridge_case_submitter


def fct_party_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Return party votes with their decision date."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).fct_party_vote


def fct_member_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Return member votes with the party whose seat the member held on the decision date."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).fct_member_vote


def int_party_votes_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Return party votes keyed by party abbreviation, term and month."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).int_party_votes_keyed


def mart_party_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly counts of the decisions each party pair both voted on and agreed on."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).mart_party_agreement


def mart_party_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Return voting participation counts per month and party."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).mart_party_participation


def mart_outcomes_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return accepted and rejected counts per month and case type."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).mart_outcomes_monthly


def mart_outcomes_by_submitter(spark: SparkSession, folder: str) -> DataFrame:
    """Return accepted and rejected counts per term, submitting party and case type."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).mart_outcomes_by_submitter


def mart_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary counts and dates."""
    return Models.of_extract(spark, folder, PINNED_SETTINGS).mart_overview
