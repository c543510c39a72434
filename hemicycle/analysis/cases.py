"""Case analyses: party co-signatures, timelines and groups linked by shared decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.components import connected_components
from hemicycle.operators.joins import lookup_join
from hemicycle.plans.calendar import filter_to_calendar
from hemicycle.plans.core import case_links
from hemicycle.settings import Settings
from hemicycle.sources.scratch import materialize


def distinct_case_links(scoped_decisions: DataFrame) -> DataFrame:
    """Return deduplicated `case_links`. Duplicates are within a decision, so no shuffle is needed."""
    return case_links(
        scoped_decisions.withColumn("case_ids", F.array_distinct("case_ids"))
    )


def cosigning_parties(
    signers: DataFrame, cases: DataFrame, links: DataFrame, settings: Settings
) -> DataFrame:
    """Count total and accepted cases per term, submitting party and co-signing party.

    Signers are aggregated by party before the self-join, so a case with many signatures produces
    no more pairs than one that every party signed once.
    """
    party_relations = signers.filter("actor_party IS NOT NULL").groupBy(
        "case_id", "actor_party"
    )
    party_relations = party_relations.agg(F.collect_set("relation").alias("relations"))

    def select_parties_by_relation(relation: str, alias: str) -> DataFrame:
        matching_parties = party_relations.filter(
            F.array_contains("relations", relation)
        )
        return matching_parties.selectExpr("case_id", f"actor_party AS {alias}")

    accepted_cases = (
        links.filter("outcome = 'accepted'").select("case_id", "outcome").distinct()
    )
    case_terms = filter_to_calendar(cases, "started_on", settings).select(
        "case_id", "term_id"
    )
    case_details = case_terms.join(accepted_cases, "case_id", "left")
    submitters = select_parties_by_relation("submitter", "submitter_party").join(
        case_details, "case_id"
    )
    return (
        lookup_join(
            select_parties_by_relation("co_submitter", "cosigner_party"),
            submitters,
            "case_id",
        )
        .groupBy("term_id", "submitter_party", "cosigner_party")
        .agg(F.count("*").alias("cases"), F.count("outcome").alias("cases_accepted"))
    )


def build_case_timeline(cases: DataFrame, distinct_links: DataFrame) -> DataFrame:
    """Return each case's start date, decision count, decision date range and latest outcome."""
    sort_key = F.struct("decided_on", "decision_id", "outcome")
    decision_stats = distinct_links.groupBy("case_id").agg(
        F.count("*").alias("decisions"),
        F.min("decided_on").alias("first_decided_on"),
        F.max("decided_on").alias("last_decided_on"),
        F.max(F.when(F.isnotnull("outcome"), sort_key)).alias("final"),
    )
    return cases.join(decision_stats, "case_id", "left").selectExpr(
        "case_id",
        "case_type",
        "started_on",
        "coalesce(decisions, 0) AS decisions",
        "first_decided_on",
        "last_decided_on",
        "final.outcome AS final_outcome",
        "bigint(datediff(final.decided_on, started_on)) AS days_to_outcome",
    )


def group_linked_cases(cases: DataFrame, distinct_links: DataFrame) -> DataFrame:
    """Assign each case to a connected component of cases linked by shared decisions.

    Each decision's cases get an edge to its minimum case id, which avoids generating all pairs.
    """
    case_ids = cases.select("case_id")
    valid_links = lookup_join(distinct_links, case_ids, "case_id", "left_semi")
    valid_links = materialize(valid_links.select("decision_id", "case_id"))
    anchors = valid_links.groupBy("decision_id").agg(F.min("case_id").alias("anchor"))
    edges = lookup_join(valid_links, anchors, "decision_id").select("case_id", "anchor")
    components = connected_components(edges).toDF("case_id", "group_id")
    decisions_per_anchor = (
        anchors.groupBy("anchor").count().toDF("case_id", "decisions")
    )
    case_groups = materialize(
        case_ids.join(components, "case_id", "left")
        .join(decisions_per_anchor, "case_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "case_id"))
    )
    group_stats = case_groups.groupBy("group_id").agg(
        F.expr("count(*) AS group_cases"),
        F.expr("coalesce(sum(decisions), 0) AS group_decisions"),
    )
    return lookup_join(case_groups, group_stats, "group_id").select(
        "case_id", *group_stats.columns
    )
