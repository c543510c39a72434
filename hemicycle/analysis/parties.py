"""Party analyses: daily seat counts, voting blocs and principal voting axes."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.functions.numbers import total
from hemicycle.operators.components import connected_components
from hemicycle.operators.intervals import daily_counts
from hemicycle.operators.vectors import principal_axes, build_vote_vectors
from hemicycle.settings import Settings

MIN_BLOC_AGREEMENT = Fraction(85, 100)


def party_seats_daily(
    intervals: DataFrame, party_votes: DataFrame, settings: Settings
) -> DataFrame:
    """Count seats and votes with a mismatched `party_size`, per party record and day up to today."""
    start_date = settings.scope_start
    end_date = settings.today
    daily_seats = daily_counts(intervals, "party_id", start_date, end_date).toDF(
        "party_id", "date_day", "seated"
    )
    reported_sizes = (
        party_votes.filter(
            F.isnotnull("party_id") & F.col("decided_on").between(start_date, end_date)
        )
        .groupBy("party_id", F.col("decided_on").alias("date_day"), "party_size")
        .count()
    )
    return (
        daily_seats.join(reported_sizes, ["date_day", "party_id"], "full")
        .fillna(0, ["seated"])
        .groupBy("date_day", "party_id", "seated")
        .agg(
            total("count").alias("party_votes"),
            F.expr("sum(if(party_size != seated, count, 0)) AS size_mismatches"),
        )
    )


def find_voting_blocs(
    pairs: DataFrame,
    parties: DataFrame,
    min_shared: int,
    min_agreement: Fraction = MIN_BLOC_AGREEMENT,
) -> DataFrame:
    """Group each term's parties into blocs: connected components of pairs meeting `min_agreement`.

    `pairs` is the output of `term_agreement` and `parties` of `term_participation`. A bloc is named
    after its first party in sort order.
    """
    edges = pairs.filter(
        f"both_voted >= {min_shared}"
        f" AND same_vote * {min_agreement.denominator} >= both_voted * {min_agreement.numerator}"
    )
    node_exprs = (
        f"struct(term_id, {party_col} AS party) AS {party_col}"
        for party_col in ("party_a", "party_b")
    )
    blocs = connected_components(edges.selectExpr(*node_exprs))
    blocs = blocs.selectExpr("node.*", "component.party AS bloc")
    bloc_window = Window.partitionBy("term_id", "bloc")
    return (
        parties.join(blocs, ["term_id", "party"], "left")
        .withColumn("bloc", F.coalesce("bloc", "party"))
        .select(
            "term_id",
            "party",
            "bloc",
            F.count("*").over(bloc_window).alias("bloc_size"),
            F.sum("seats").over(bloc_window).alias("bloc_seats"),
        )
    )


def compute_party_axes(keyed_votes: DataFrame) -> DataFrame:
    """Project each term's parties onto the first two principal axes of their votes."""
    vote_matrix = build_vote_vectors(keyed_votes, "term_id", "decision_id", "party")
    return principal_axes(vote_matrix, "term_id").withColumnRenamed("voter", "party")
