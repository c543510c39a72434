"""Estimate members' 2D ideal points with a logistic item-response model of roll-call votes.

A member at x votes for decision d with probability sigmoid(a_d + b_d . x). Only votes that were
cast count, and all terms are fitted jointly, so members who never served together are comparable
through those who served with both. See Clinton, Jackman and Rivers, "The Statistical Analysis of
Roll Call Data" (2004).

Each sweep holds the positions fixed and fits all decisions in independent batches (tiles). Each
tile returns partial sums per member, from which Spark takes one Newton step for every position.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join
from hemicycle.operators.vectors import principal_axes, build_vote_vectors
from hemicycle.sources.scratch import IterationMaterializer, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_TILE = 200_000
DECISION_PRIOR_PRECISION = 0.25
DECISION_TOLERANCE = 1e-6
MAX_DECISION_STEPS = 200

# Per member: log-likelihood gradient and negative Hessian, and total and correctly predicted votes.
_MEMBER_STAT_COLUMNS = ("g_x", "g_y", "h_xx", "h_xy", "h_yy", "votes", "explained")


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within its iteration limit. No estimates are returned."""


def estimate_ideal_points(
    for_against_votes: DataFrame, tolerance: float = 0.02, max_sweeps: int = 200
) -> DataFrame:
    """Estimate each member's two coordinates and their standard errors.

    Positions have mean 0. The first dimension is the direction of greatest variance, scaled to
    variance 1; the second uses the same scale. Standard errors come from the curvature of the
    posterior given the decisions, so they are large for members with few votes. `explained` is the
    fraction of a member's votes predicted correctly. Fitting stops when a sweep moves the positions
    by less than `tolerance` relative to their spread, and raises `ConvergenceError` if that does
    not happen within `max_sweeps`.

    Members are initialized at their party's position, which aligns the terms from the first sweep.
    Subsequent updates use only their own votes.
    """
    votes = for_against_votes.selectExpr(
        "*", "0 AS house", "coalesce(seat_party_id, party_id) AS party"
    )
    votes = materialize(votes.drop("vote_id"))
    vote_matrix = build_vote_vectors(votes, "house", "decision_id", "member_id").where(
        "side != 0"
    )
    vote_matrix = materialize(vote_matrix.select("item", "voter", "side"))
    members = votes.groupBy(F.col("member_id").alias("voter")).agg(
        F.expr("max_by(party, struct(party IS NOT NULL, decided_on, party)) AS party"),
        F.min("decided_on").alias("first_vote_on"),
        F.max("decided_on").alias("last_vote_on"),
    )
    num_tiles = max(math.ceil(vote_matrix.count() / CELLS_PER_TILE), 1)

    materializer = IterationMaterializer()
    estimates = _standardize_positions(
        materializer.store(_initialize_positions(votes, members))
    )
    # The priors fix the scale from here on. Rescaling between sweeps would work against them.
    for _ in range(max_sweeps):
        estimates = materializer.store(
            _update_positions(vote_matrix, estimates, num_tiles)
        )
        if _compute_alignment_residual(estimates) < tolerance:
            break
    else:
        raise ConvergenceError(f"the positions have not settled in {max_sweeps} sweeps")
    return members.join(_standardize_positions(estimates), "voter").selectExpr(
        "voter AS member_id",
        "party AS last_party_id",
        "first_vote_on",
        "last_vote_on",
        "bigint(votes) AS votes",
        "x AS position_1",
        "y AS position_2",
        "sqrt(v_xx) AS error_1",
        "sqrt(v_yy) AS error_2",
        "explained / votes AS explained",
    )


def _initialize_positions(votes: DataFrame, members: DataFrame) -> DataFrame:
    party_vote_matrix = build_vote_vectors(votes, "house", "decision_id", "party")
    axes = principal_axes(party_vote_matrix, "house").withColumnRenamed(
        "voter", "party"
    )
    # Deterministic per-member jitter breaks the symmetry when parties are unknown.
    jitter_template = "coalesce({axis}, 0) + hash(voter, '{axis}') / 1e11"
    return lookup_join(members, axes, "party", "left").selectExpr(
        "voter",
        jitter_template.format(axis="axis_1") + " AS x",
        jitter_template.format(axis="axis_2") + " AS y",
        "1D AS v_xx",
        "0D AS v_xy",
        "1D AS v_yy",
    )


def _update_positions(
    vote_matrix: DataFrame, estimates: DataFrame, num_tiles: int
) -> DataFrame:
    """Update the positions `x`, `y` and their covariance `v_*` under a standard normal prior."""
    positions = estimates.select("voter", "x", "y")
    schema = "voter string, " + ", ".join(
        f"{name} double" for name in _MEMBER_STAT_COLUMNS
    )
    member_stats = (
        lookup_join(vote_matrix, positions, "voter")
        .groupBy(F.pmod(F.xxhash64("item"), num_tiles))
        .applyInPandas(_fit_decisions, schema)
        .groupBy("voter")
        .agg(*(F.sum(name).alias(name) for name in _MEMBER_STAT_COLUMNS))
    )
    newton_steps = member_stats.join(positions, "voter").selectExpr(
        "*",
        "(h_xx + 1) * (h_yy + 1) - h_xy * h_xy AS determinant",
        "(h_yy + 1) / determinant AS v_xx",
        "-h_xy / determinant AS v_xy",
        "(h_xx + 1) / determinant AS v_yy",
        "v_xx * (g_x - x) + v_xy * (g_y - y) AS step_x",
        "v_xy * (g_x - x) + v_yy * (g_y - y) AS step_y",
        "hypot(step_x, step_y) AS moved",
    )
    # Clip the step length to 1, because a full Newton step overshoots far from the optimum.
    updated_coords = {c: F.expr(f"{c} + step_{c} / greatest(moved, 1)") for c in "xy"}
    return newton_steps.selectExpr("*", "x AS old_x", "y AS old_y").withColumns(
        updated_coords
    )


def _compute_alignment_residual(estimates: DataFrame) -> float:
    """Return a sweep's relative change in positions, ignoring translation, rotation and scaling."""
    moments = estimates.selectExpr(
        "covar_pop(x, old_x) + covar_pop(y, old_y)",
        "covar_pop(x, old_y) - covar_pop(y, old_x)",
        "(var_pop(x) + var_pop(y)) * (var_pop(old_x) + var_pop(old_y))",
    )
    dot, cross, variance_product = moments.first()
    return (
        math.sqrt(max(1 - (dot**2 + cross**2) / variance_product, 0))
        if variance_product
        else 0.0
    )


def _fit_decisions(tile: pd.DataFrame) -> pd.DataFrame:
    """Fit each decision in the tile and return per-member sums of `_MEMBER_STAT_COLUMNS`."""
    tile = tile.sort_values(["item", "voter"], ignore_index=True)
    decision_indices = tile["item"].factorize()[0]
    offsets = np.flatnonzero(np.diff(decision_indices, prepend=-1))
    design = np.column_stack([np.ones(len(tile)), tile["x"], tile["y"]])
    outer_products = design[:, :, None] * design[:, None, :]
    in_favour = tile["side"].to_numpy() > 0

    coefficients = np.zeros((len(offsets), 3))
    probs = np.full(len(tile), 0.5)
    for _ in range(MAX_DECISION_STEPS):
        gradient = np.add.reduceat((in_favour - probs)[:, None] * design, offsets)
        neg_hessian = np.add.reduceat(
            (probs * (1 - probs))[:, None, None] * outer_products, offsets
        )
        gradient -= DECISION_PRIOR_PRECISION * coefficients
        neg_hessian += DECISION_PRIOR_PRECISION * np.eye(3)
        step = np.linalg.solve(neg_hessian, gradient[:, :, None])[:, :, 0]
        coefficients += step / np.maximum(
            np.linalg.norm(step, axis=1, keepdims=True), 1
        )
        probs = (
            1 + np.tanh((design * coefficients[decision_indices]).sum(axis=1) / 2)
        ) / 2
        if np.abs(step).max() < DECISION_TOLERANCE:
            break
    else:
        raise ConvergenceError(
            f"a decision has not settled in {MAX_DECISION_STEPS} steps"
        )

    _, b_x, b_y = coefficients[decision_indices].T
    residual = in_favour - probs
    weight = probs * (1 - probs)
    derivatives = (
        residual * b_x,
        residual * b_y,
        weight * b_x**2,
        weight * b_x * b_y,
        weight * b_y**2,
    )
    vote_stats = pd.DataFrame(
        dict(
            zip(
                _MEMBER_STAT_COLUMNS,
                (*derivatives, 1.0, 1.0 * (np.abs(residual) < 0.5)),
            )
        )
    )
    return vote_stats.groupby(tile["voter"]).sum().reset_index()


def _standardize_positions(estimates: DataFrame) -> DataFrame:
    """Centre, rotate and scale positions into the reported frame. The model is invariant to this."""
    moments = estimates.agg(
        F.avg("x"), F.avg("y"), F.var_pop("x"), F.covar_pop("x", "y"), F.var_pop("y")
    )
    mean_x, mean_y, var_x, cov_xy, var_y = (moment or 0.0 for moment in moments.first())
    angle = math.atan2(2 * cov_xy, var_x - var_y) / 2
    scale = (
        math.sqrt((var_x + var_y + math.hypot(2 * cov_xy, var_x - var_y)) / 2) or 1.0
    )
    c = math.cos(angle) / scale
    s = math.sin(angle) / scale

    def project_covariance(p: tuple[float, float], q: tuple[float, float]) -> Column:
        cross_term = p[0] * q[1] + p[1] * q[0]
        return F.expr(
            f"{p[0] * q[0]}D * v_xx + {cross_term}D * v_xy + {p[1] * q[1]}D * v_yy"
        )

    x = F.col("x") - mean_x
    y = F.col("y") - mean_y
    first_axis = (c, s)
    second_axis = (-s, c)
    return estimates.withColumns(
        {
            "x": x * c + y * s,
            "y": y * c - x * s,
            "v_xx": project_covariance(first_axis, first_axis),
            "v_xy": project_covariance(first_axis, second_axis),
            "v_yy": project_covariance(second_axis, second_axis),
        }
    )
