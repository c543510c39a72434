"""Aggregated report tables. Row counts scale with parties, terms and months, not with votes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.functions.labels import month_label
from hemicycle.functions.numbers import safe_ratio


def term_participation(participation: DataFrame) -> DataFrame:
    """Aggregate participation per term and party, ranking parties by seats in their last month."""
    count_columns = ("decisions", "took_part", "not_voted", "declared_mistakes")
    per_term = (
        participation.dropna(subset=["term_id", "party"])
        .groupBy("term_id", "party")
        .agg(
            F.expr("coalesce(max_by(seats, month_start), 0) AS seats"),
            F.max("month_start").alias("last_month"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
    rank_window = Window.partitionBy("term_id").orderBy(F.desc("seats"), "party")
    return per_term.select(
        "term_id",
        "party",
        F.row_number().over(rank_window).cast("bigint").alias("party_rank"),
        "seats",
        "last_month",
        *count_columns,
        safe_ratio("took_part", "decisions").alias("share"),
    )


def term_agreement(agreement: DataFrame, min_shared: int) -> DataFrame:
    """Aggregate agreement per term and pair. `share` is null below `min_shared` shared votes."""
    per_term = agreement.groupBy("term_id", "party_a", "party_b").agg(
        F.sum("decisions_both_voted").alias("both_voted"),
        F.sum("decisions_same_vote").alias("same_vote"),
    )
    return per_term.withColumn(
        "share", safe_ratio("same_vote", "both_voted", min_shared)
    )


def agreement_matrix(pairs: DataFrame) -> DataFrame:
    """Expand `term_agreement` into a symmetric matrix with rows for both (a, b) and (b, a)."""
    stack_expr = "stack(2, party_a, party_b, party_b, party_a) AS (a, b)"
    return pairs.selectExpr("term_id", stack_expr, "share", "both_voted", "same_vote")


def monthly_motions(outcomes: DataFrame) -> DataFrame:
    """Count accepted and rejected motions per month, across terms."""
    months = (
        outcomes.filter("case_type = 'motion'")
        .groupBy("month_start")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    )
    return months.select(
        "month_start",
        F.row_number()
        .over(Window.orderBy("month_start"))
        .cast("bigint")
        .alias("month_no"),
        month_label("month_start").alias("label"),
        "accepted",
        "rejected",
    )


def motions_by_party(submitter_outcomes: DataFrame, parties: DataFrame) -> DataFrame:
    """Return motion outcomes for each party in `term_participation`.

    The submitter's party is free text. Rows that match no voting party are dropped.
    """
    motions = submitter_outcomes.filter(
        "case_type = 'motion' AND accepted + rejected > 0"
    )
    motions = motions.withColumnRenamed("submitter_party", "party")
    return motions.join(parties, ["term_id", "party"]).select(
        "term_id",
        "party",
        "party_rank",
        "accepted",
        "rejected",
        safe_ratio("accepted", F.expr("accepted + rejected")).alias("accepted_share"),
    )
