"""Test the statistical analyses against NumPy for exact results and on held-out votes otherwise."""

import os
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hemicycle.analysis import predictions, queries
from hemicycle.analysis.cases import distinct_case_links
from hemicycle.analysis.ideal_points import ConvergenceError, estimate_ideal_points
from hemicycle.analysis.members import filter_for_against_votes
from hemicycle.operators.clustering import cluster_voters
from hemicycle.operators.vectors import principal_axes
from hemicycle.plans.models import Models
from hemicycle.settings import PINNED_SETTINGS
from hemicycle.sources.literals import literal_table
from hemicycle.sources.scratch import materialize
from tests.compare import sorted_tuples

VOTE_SCHEMA = """decision_id string, member_id string, party_id string, seat_party_id string,
    decided_on date, vote string"""
PREDICTION_START = queries.PREDICTION_START_DATE


def vote_matrix(votes_pdf: pd.DataFrame, voter_col: str) -> pd.DataFrame:
    encoded_pdf = votes_pdf.assign(
        side=votes_pdf["vote"].map({"for": 1, "against": -1}).fillna(0)
    )
    return np.sign(
        encoded_pdf.pivot_table("side", "decision_id", voter_col, "sum", fill_value=0)
    )


def vote_vectors_df(spark, vectors_by_term: dict[int, dict[str, list[int]]]):
    rows = [
        (term, str(item), voter, side, 1)
        for term, vectors in vectors_by_term.items()
        for voter, sides in vectors.items()
        for item, side in enumerate(sides)
    ]
    return literal_table(
        spark, rows, "term int, item string, voter string, side int, votes bigint"
    )


def assert_stable_clusters(
    vectors: np.ndarray, cluster_ids: np.ndarray, distances: np.ndarray
):
    """Assert that each vector is assigned to its nearest centroid. Rows must be sorted by voter."""
    num_clusters = min(4, len(np.unique(vectors, axis=0)))
    assert list(dict.fromkeys(cluster_ids)) == list(range(num_clusters))
    centroids = np.array(
        [
            vectors[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(num_clusters)
        ]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(vectors)), cluster_ids], abs=1e-9
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-9)


def test_zero_variance_axis_is_null(spark):
    vectors_by_term = {
        1: {"b": [1, -1], "a": [-1, 1]},
        2: {"a": [1], "b": [1], "c": [1]},
        3: {"a": [0]},
    }
    sqrt_half = pytest.approx(0.5**0.5)
    assert sorted_tuples(
        principal_axes(vote_vectors_df(spark, vectors_by_term), "term")
    ) == [
        (1, "a", sqrt_half, None),
        (1, "b", pytest.approx(-(0.5**0.5)), None),
        *((2, voter, None, None) for voter in "abc"),
        (3, "a", None, None),
    ]


def test_principal_axes_raises_when_group_exceeds_max_voters(spark, spark_conf):
    spark_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    vectors_df = vote_vectors_df(
        spark, {1: {"a": [1, -1], "b": [-1, 1], "c": [1, 1]}, 2: {"d": [1]}}
    )
    assert sorted_tuples(
        principal_axes(vectors_df, "term", max_voters=3), "voter"
    ) == list(zip("abcd"))
    with pytest.raises(PythonException, match="over 2 voters"):
        principal_axes(vectors_df, "term", max_voters=2).collect()


def test_clustering_converges_for_large_groups_and_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    blocs = rng.choice([-1, 1], (4, 12)).tolist()
    vectors_by_term = {
        1: {f"v{n:02d}": rng.integers(-1, 2, 6).tolist() for n in range(14)},
        2: {"a": [1, 1], "b": [1, 1], "c": [1, 1], "d": [0, 0], "e": [-1, 1]},
        3: {"a": [0], "b": [0]},
        4: {f"v{n:04d}": [*blocs[n % 4], n % 3 - 1] for n in range(1200)},
    }
    clusters_pdf = cluster_voters(
        vote_vectors_df(spark, vectors_by_term), "term", 4
    ).toPandas()
    for term, term_pdf in clusters_pdf.sort_values("voter").groupby("term"):
        vectors = np.array(list(vectors_by_term[term].values()))
        assert_stable_clusters(
            vectors, term_pdf["cluster"].to_numpy(), term_pdf["distance"].to_numpy()
        )


def test_ideal_points_recover_simulated_positions_across_terms(spark):
    rng = np.random.default_rng(0)
    true_positions = rng.normal(size=(90, 2)) * [1, 0.6]
    rows = []
    for decision in range(300):
        slope = rng.normal(size=2) * 2
        intercept = rng.normal()
        # Only members 30-59 serve in both terms, and member 0 rarely votes.
        active_members = range(decision > 5, 60) if decision < 150 else range(30, 90)
        for member in active_members:
            vote = (
                "for"
                if true_positions[member] @ slope + intercept > rng.logistic()
                else "against"
            )
            party = str(np.round(true_positions[member]).clip(-1, 1) + 0)
            rows.append(
                (f"d{decision}", f"m{member:02d}", None, party, date(2024, 1, 1), vote)
            )
    estimates_pdf = (
        estimate_ideal_points(literal_table(spark, rows, VOTE_SCHEMA))
        .orderBy("member_id")
        .toPandas()
    )

    positions = estimates_pdf[["position_1", "position_2"]].to_numpy()
    assert positions.mean(axis=0) == pytest.approx([0, 0], abs=1e-9)
    assert positions[:, 1].var() < positions[:, 0].var() == pytest.approx(1)
    design_matrix = np.column_stack([np.ones(90), true_positions])
    aligned = design_matrix @ np.linalg.lstsq(design_matrix, positions)[0]
    std_errors = estimates_pdf[["error_1", "error_2"]].to_numpy()
    assert (np.var(positions - aligned, axis=0) < 0.1 * positions.var(axis=0)).all()
    assert (np.abs(positions - aligned) < 2.5 * std_errors).mean() > 0.9
    assert std_errors[0, 0] > 3 * np.median(std_errors[:, 0])


def test_slow_fit_converges_or_raises_at_max_sweeps(spark):
    # Convergence is slow: initialization is arbitrary without parties, and few members overlap.
    rng = np.random.default_rng(1)
    true_positions = rng.normal(size=(40, 2))
    rows = []
    for decision in range(150):
        slope = rng.normal(size=2) * 2
        first_member = decision % 30
        for member in range(first_member, first_member + 11):
            vote = (
                "for" if true_positions[member] @ slope > rng.logistic() else "against"
            )
            rows.append(
                (f"d{decision}", f"m{member}", None, None, date(2024, 1, 1), vote)
            )
    votes_df = literal_table(spark, rows, VOTE_SCHEMA)
    with pytest.raises(ConvergenceError):
        estimate_ideal_points(votes_df, max_sweeps=8)
    assert estimate_ideal_points(votes_df).count() == 40


def test_ideal_points_predict_held_out_votes(spark, data_folder):
    folder = os.path.join(data_folder, "sf0.1")
    votes_df = filter_for_against_votes(
        Models.of_extract(spark, folder, PINNED_SETTINGS).fct_member_vote,
        PINNED_SETTINGS,
    )
    votes_df = materialize(
        votes_df.withColumn("held_out", F.pmod(F.hash("vote_id"), F.lit(5)) == 0)
    )
    joined_pdf = votes_df.join(
        estimate_ideal_points(votes_df.where("NOT held_out")), "member_id"
    ).toPandas()
    model_correct, baseline_correct = [], []
    for _, decision_pdf in joined_pdf.groupby("decision_id"):
        design_matrix = np.column_stack(
            [
                np.ones(len(decision_pdf)),
                decision_pdf["position_1"],
                decision_pdf["position_2"],
            ]
        )
        labels = np.where(decision_pdf["vote"] == "for", 1, -1)
        held_out = decision_pdf["held_out"].to_numpy()
        coefficients = np.linalg.lstsq(design_matrix[~held_out], labels[~held_out])[0]
        model_correct += list(
            design_matrix[held_out] @ coefficients * labels[held_out] > 0
        )
        baseline_correct += list(labels[~held_out].sum() * labels[held_out] > 0)
    assert np.mean(model_correct) > max(0.85, np.mean(baseline_correct) + 0.1)


def test_motion_model_meets_auc_threshold_on_later_motions(spark, data_folder):
    folder = os.path.join(data_folder, "sf0.1")
    scored_pdf = queries.motion_outcome_model(spark, folder).toPandas()
    assert (
        len(scored_pdf) > 1000
        and not scored_pdf.duplicated(["decision_id", "case_id"]).any()
    )
    assert (
        scored_pdf["p_accepted"].between(0, 1).all()
        and (scored_pdf["decided_on"] >= PREDICTION_START).all()
    )
    rejected_scores, accepted_scores = (
        scores.to_numpy() for _, scores in scored_pdf.groupby("accepted")["p_accepted"]
    )
    assert (accepted_scores[:, None] > rejected_scores).mean() > 0.68


def test_motion_model_has_no_target_leakage(spark, tangled):
    models = Models.of_extract(spark, tangled, PINNED_SETTINGS).compute_shared()
    links_df = distinct_case_links(models.decisions_in_scope)

    def predict_scores(links_df, start_date=PREDICTION_START):
        submitters_df = models.bridge_case_submitter
        scored_df = predictions.predict_motion_outcomes(
            links_df, models.dim_case, submitters_df, start_date
        )
        return [row[-1] for row in sorted_tuples(scored_df)]

    masked_outcome = F.expr(
        f"if(decided_on >= '{PREDICTION_START}' AND outcome IS NOT NULL, 'rejected', outcome)"
    )
    assert predict_scores(
        links_df.withColumn("outcome", masked_outcome)
    ) == pytest.approx(predict_scores(links_df))
    assert set(predict_scores(links_df, date(2000, 1, 1))) == {0.5}
