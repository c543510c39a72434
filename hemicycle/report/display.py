"""Format report tables for display. Party tables cover only the latest term."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.labels import count_label, day_label, percent_label, term_label


def agreement_labels(
    pairs: DataFrame, parties: DataFrame, overview: DataFrame
) -> DataFrame:
    """Format the shared vote count, agreement share and as-of date for each party pair."""
    return _filter_latest_term(pairs, parties).select(
        "party_a",
        "party_b",
        term_label("term_id").alias("term_label"),
        count_label("both_voted").alias("both_label"),
        percent_label("share").alias("share_label"),
        day_label(overview.select("latest_source_change_on").scalar()).alias(
            "as_of_label"
        ),
    )


def party_labels(parties: DataFrame, motions: DataFrame) -> DataFrame:
    """Format each party's seats, participation and motion outcomes, if it submitted any."""
    outcomes = motions.select("term_id", "party", "accepted", "rejected")
    with_motions = _filter_latest_term(parties, parties).join(
        outcomes, ["term_id", "party"], "left"
    )
    return with_motions.select(
        "party",
        "party_rank",
        term_label("term_id").alias("term_label"),
        "seats",
        count_label("decisions").alias("decisions_label"),
        percent_label("share").alias("took_part_label"),
        count_label("accepted").alias("accepted_label"),
        count_label("rejected").alias("rejected_label"),
        percent_label(F.expr("accepted / (accepted + rejected)")).alias(
            "accepted_share_label"
        ),
    )


def headline_labels(overview: DataFrame) -> DataFrame:
    """Format the overview metrics and unpivot them into (`figure`, `label`) rows."""
    formatted = overview.select(
        *(
            (day_label(name) if dtype == "date" else count_label(name)).alias(name)
            for name, dtype in overview.dtypes
        )
    )
    return formatted.unpivot([], overview.columns, "figure", "label")


def _filter_latest_term(df: DataFrame, parties: DataFrame) -> DataFrame:
    return df.filter(F.col("term_id") == parties.agg(F.max("term_id")).scalar())
