"""Models that train on decisions before a cutoff date and score those on or after it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.classification import fit_logistic_regression
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.vectors import AXES, principal_axes, build_vote_vectors
from hemicycle.sources.scratch import materialize

# Smoothing: a feature's target encoding gets half weight when based on this many decisions.
FEATURE_PRIOR_WEIGHT = 30
# Fixed-point sums are exact in any order, and individual terms can be subtracted back out.
FIXED_POINT_SCALE = 1_000_000


def predict_motion_outcomes(
    distinct_links: DataFrame, cases: DataFrame, signers: DataFrame, since: date
) -> DataFrame:
    """Predict the acceptance probability of each motion decision on or after `since`.

    A motion's features are its submitting parties, its co-signing parties and the words of its
    title and subject. Each gets a leave-one-out target encoding: how far the acceptance rate of
    other earlier motions with that feature exceeds the base rate. A logistic regression combines
    the encodings of the three feature types.
    """
    motions = cases.filter("case_type = 'motion'")
    motion_decisions = lookup_join(
        distinct_links, motions.select("case_id"), "case_id", "left_semi"
    )
    examples = materialize(
        motion_decisions.filter("outcome IS NOT NULL").selectExpr(
            "decision_id", "case_id", "decided_on", "outcome = 'accepted' AS accepted"
        )
    )
    is_training = F.col("decided_on") < since
    case_stats = examples.groupBy("case_id").agg(
        F.count_if(is_training).alias("own_decisions"),
        F.count_if(is_training & F.col("accepted")).alias("own_accepted"),
    )
    raw_features = materialize(
        lookup_join(_extract_motion_features(motions, signers), case_stats, "case_id")
    )
    feature_stats = raw_features.groupBy("kind", "trait").agg(
        F.sum("own_decisions").alias("decisions"),
        F.sum("own_accepted").alias("accepted"),
    )
    base_rate = (
        examples.filter(is_training).selectExpr("avg(int(accepted))").first()[0] or 0
    )
    target_encoding = f"""bigint(
        {FIXED_POINT_SCALE} * (accepted - own_accepted - {base_rate}D * (decisions - own_decisions))
        / (decisions - own_decisions + {FEATURE_PRIOR_WEIGHT}))"""
    feature_exprs = [
        f"sum({target_encoding}) FILTER (WHERE kind = 'submitter') / {FIXED_POINT_SCALE}",
        f"sum({target_encoding}) FILTER (WHERE kind = 'co_submitter') / {FIXED_POINT_SCALE}",
        f"avg({target_encoding}) FILTER (WHERE kind = 'word') / {FIXED_POINT_SCALE}",
        "log1p(count_if(kind = 'co_submitter'))",
    ]
    features = materialize(
        lookup_join(raw_features, feature_stats, ["kind", "trait"])
        .groupBy("case_id")
        .agg(
            F.array(*(F.expr(f"coalesce({expr}, 0)") for expr in feature_exprs)).alias(
                "features"
            )
        )
    )
    dataset = lookup_join(examples, features, "case_id", "left")
    default_features = F.lit([0.0] * len(feature_exprs))
    dataset = dataset.withColumn("features", F.coalesce("features", default_features))
    probability = fit_logistic_regression(dataset.filter(is_training), "accepted")
    return dataset.filter(~is_training).select(
        *examples.columns, probability.alias("p_accepted")
    )


def party_votes(keyed_votes: DataFrame, since: date) -> DataFrame:
    """Predict the probability that each party vote is `for`, in months starting on or after `since`.

    Earlier votes determine the parties' positions on two principal axes. Each decision is encoded
    by how the other parties voted, overall and along each axis, and a logistic regression combines
    that with the party's own position. Parties unseen in training are placed at the origin.
    """
    is_holdout = (F.col("month_start") >= since).alias("later")
    votes = keyed_votes.filter("party IS NOT NULL")
    votes = materialize(
        votes.select("vote_id", "decision_id", "party", "vote", is_holdout)
    )
    vote_matrix = materialize(
        build_vote_vectors(votes, "later", "decision_id", "party")
    )
    axes = materialize(
        principal_axes(vote_matrix.filter("NOT later"), "later").drop("later")
    )
    training = _add_leave_one_out_features(
        vote_matrix.filter("NOT later AND side != 0"), axes
    )
    probability = fit_logistic_regression(training, "side > 0")
    holdout = _add_leave_one_out_features(vote_matrix.filter("later"), axes)
    holdout = holdout.selectExpr("item AS decision_id", "voter AS party", "features")
    return lookup_join(votes.filter("later"), holdout, ["decision_id", "party"]).select(
        "vote_id", "decision_id", "party", "vote", probability.alias("p_for")
    )


def _extract_motion_features(motions: DataFrame, signers: DataFrame) -> DataFrame:
    text = F.lower(F.concat_ws(" ", "title", "subject"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))
    word_features = motions.select(
        "case_id", F.lit("word").alias("kind"), F.explode(words).alias("trait")
    )
    signer_features = signers.selectExpr(
        "case_id", "relation AS kind", "coalesce(actor_party, '') AS trait"
    )
    return word_features.unionByName(signer_features.distinct())


def _add_leave_one_out_features(vote_matrix: DataFrame, axes: DataFrame) -> DataFrame:
    """Add `features` aggregating the votes on each row's item, excluding the row's own vote."""
    votes_with_axes = lookup_join(vote_matrix, axes, "voter", "left").selectExpr(
        "item",
        "voter",
        "side",
        *(f"bigint(coalesce({a}, 0) * {FIXED_POINT_SCALE}) AS {a}" for a in AXES),
    )
    item_totals = votes_with_axes.groupBy("item").agg(
        F.expr("sum(side) AS net"),
        F.expr("sum(abs(side)) AS sided"),
        *(F.expr(f"sum(side * {axis}) AS net_{axis}") for axis in AXES),
    )
    feature_exprs = [
        "(net - side) / greatest(sided - abs(side), 1)",
        *(
            f"{axis} / {FIXED_POINT_SCALE} * (net_{axis} - side * {axis}) / {FIXED_POINT_SCALE}"
            for axis in AXES
        ),
    ]
    return lookup_join(votes_with_axes, item_totals, "item").withColumn(
        "features", F.array(*map(F.expr, feature_exprs))
    )
