"""Named queries that build the report and its tables from an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.plans import marts
from hemicycle.plans.models import Models
from hemicycle.plans.storage import write_marts, read_marts
from hemicycle.report import display, tables
from hemicycle.report.document import read_report, write_report
from hemicycle.settings import PINNED_SETTINGS
from hemicycle.sources.warehouse import Warehouse


def term_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Return participation per term and party, ranked by latest seat count."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return tables.term_participation(models.mart_party_participation)


def term_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return voting agreement per term, with one row per unordered party pair."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return tables.term_agreement(
        models.mart_party_agreement, PINNED_SETTINGS.min_shared
    )


def agreement_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symmetric agreement matrix for each term."""
    return tables.agreement_matrix(term_agreement(spark, folder))


def monthly_motions(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly counts of accepted and rejected motions, with month labels."""
    return tables.monthly_motions(
        Models.of_extract(spark, folder, PINNED_SETTINGS).mart_outcomes_monthly
    )


def motions_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Return motion outcomes per term and submitting party."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    parties = tables.term_participation(models.mart_party_participation)
    return tables.motions_by_party(models.mart_outcomes_by_submitter, parties)


def agreement_table_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest term's agreement per party pair, formatted for display."""
    models = _vote_models(spark, folder)
    return display.agreement_labels(
        tables.term_agreement(models.mart_party_agreement, PINNED_SETTINGS.min_shared),
        tables.term_participation(models.mart_party_participation),
        models.mart_overview,
    )


def party_table_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest term's participation and motions per party, formatted for display."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    models.compute_once("mart_party_participation", "mart_outcomes_by_submitter")
    parties = tables.term_participation(models.mart_party_participation)
    motions = tables.motions_by_party(models.mart_outcomes_by_submitter, parties)
    return display.party_labels(parties, motions)


def headline_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's headline metrics, formatted for display."""
    return display.headline_labels(
        Models.of_extract(spark, folder, PINNED_SETTINGS).mart_overview
    )


def report_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the marts, write the report from them to `output`, and read its terms back."""
    warehouse = Warehouse.temporary(spark)
    output = output or f"{warehouse.root}/report"
    write_marts(warehouse, _vote_models(spark, folder))
    write_report(read_marts(warehouse), output, PINNED_SETTINGS.min_shared)
    return read_report(spark, output).select(F.inline("terms"))


def _vote_models(spark: SparkSession, folder: str) -> Models:
    """Return models that compute votes and decisions once for reuse across marts."""
    models = Models.of_extract(spark, folder, PINNED_SETTINGS)
    return models.compute_shared(
        marts.DETAIL_COLUMNS, "stg_votes", "decisions_in_scope"
    )
