"""Build, write and read the report as a nested JSON document for rendering on a web page."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.labels import term_label
from hemicycle.operators.schemas import enforce_schema
from hemicycle.plans.calendar import TERMS
from hemicycle.plans.schemas import MARTS
from hemicycle.report import tables
from hemicycle.sources.jsonl import JSON_WRITE_OPTIONS
from hemicycle.sources.tables import FULL, CommitLog

# At this limit, a term's agreement matrix has about 250,000 cells, or roughly 15 MB of JSON.
MAX_PARTIES = 500

DOCUMENT_SCHEMA = f"""
    overview struct<{MARTS["mart_overview"]}>,
    terms array<struct<
        term_id bigint,
        label string,
        parties array<string>,
        cells array<struct<a string, b string, share double, both bigint, same bigint>>,
        participation array<struct<
            party string, seats bigint, decisions bigint, took_part bigint, share double>>,
        motions_by_party array<struct<party string, accepted bigint, rejected bigint>>>>,
    months array<struct<
        month_start date, month_no bigint, label string, accepted bigint, rejected bigint>>,
    term_starts array<struct<month_start date, label string>>,
    min_shared int"""


def build_report_document(
    marts: Mapping[str, DataFrame], min_shared: int, max_parties: int = MAX_PARTIES
) -> DataFrame:
    """Build the report as a single row, with terms descending and months ascending.

    The row must fit in one task, so the job fails if a term has more than `max_parties` parties.
    The functions in `tables` return the same data without a size limit.
    """
    terms = _build_terms(marts, min_shared, max_parties)
    months = tables.monthly_motions(marts["mart_outcomes_monthly"])
    term_starts = (
        F.struct(
            F.lit(term.installed_on.replace(day=1)).alias("month_start"),
            term_label(F.lit(term.term_id)).alias("label"),
        )
        for term in TERMS[1:]
    )
    return marts["mart_overview"].select(
        F.struct("*").alias("overview"),
        terms.agg(_collect_sorted(F.struct("*"), F.negative("term_id")))
        .scalar()
        .alias("terms"),
        months.agg(_collect_sorted(F.struct("*"), "month_start"))
        .scalar()
        .alias("months"),
        F.array(*term_starts).alias("term_starts"),
        F.lit(min_shared).alias("min_shared"),
    )


def write_report(marts: Mapping[str, DataFrame], folder: str, min_shared: int) -> str:
    """Write a new version of the report under `folder` and return its path."""
    document = enforce_schema(build_report_document(marts, min_shared), DOCUMENT_SCHEMA)
    writer = document.coalesce(1).write.format("json").options(**JSON_WRITE_OPTIONS)
    return CommitLog(document.sparkSession, folder).add(writer, FULL)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of the report under `folder`."""
    latest_path = CommitLog(spark, folder).newest()
    if latest_path is None:
        raise FileNotFoundError(f"{folder} holds no report")
    return (
        spark.read.schema(DOCUMENT_SCHEMA).option("mode", "FAILFAST").json(latest_path)
    )


def _build_terms(
    marts: Mapping[str, DataFrame], min_shared: int, max_parties: int
) -> DataFrame:
    parties = tables.term_participation(marts["mart_party_participation"])
    error_msg = f"a term has over {max_parties} parties, too many for one document"
    parties = parties.filter(
        F.isnull(F.assert_true(F.col("party_rank") <= max_parties, error_msg))
    )
    motions = tables.motions_by_party(marts["mart_outcomes_by_submitter"], parties)
    pairs = tables.term_agreement(marts["mart_party_agreement"], min_shared)
    turnout = F.struct("party", "seats", "decisions", "took_part", "share")
    cell = F.expr("struct(a, b, share, both_voted AS both, same_vote AS same)")
    outcome = F.struct("party", "accepted", "rejected")
    party_lists = parties.groupBy("term_id").agg(
        _collect_sorted(turnout, "party_rank").alias("turnout")
    )
    motion_lists = motions.groupBy("term_id").agg(
        _collect_sorted(outcome, "party_rank").alias("motions")
    )
    cell_lists = tables.agreement_matrix(pairs).groupBy("term_id")
    cell_lists = cell_lists.agg(_collect_sorted(cell, "a", "b").alias("cells"))
    return (
        party_lists.join(cell_lists, "term_id", "left")
        .join(motion_lists, "term_id", "left")
        .select(
            "term_id",
            term_label("term_id").alias("label"),
            F.col("turnout.party").alias("parties"),
            F.coalesce("cells", F.array()).alias("cells"),
            F.col("turnout").alias("participation"),
            F.coalesce("motions", F.array()).alias("motions_by_party"),
        )
    )


def _collect_sorted(element: Column, *sort_keys: Column | str) -> Column:
    """Collect a group's elements into an array ordered by `sort_keys`."""
    return F.sort_array(F.collect_list(F.struct(*sort_keys, element.alias("element"))))[
        "element"
    ]
