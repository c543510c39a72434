"""Sparse voter vectors, with one `side` of -1, 0 or 1 per `item`.

The number of items grows with the data, but the number of voters does not. Spark reduces the
vectors to a voter-by-voter Gram matrix, and only that matrix is decomposed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.agreement import pair_counts

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AXES = ("axis_1", "axis_2")
# At this limit, the inner products and Gram matrix use a few hundred megabytes in a single task.
MAX_VOTERS = 2000


def build_vote_vectors(
    votes_df: DataFrame, group_col: str, item_col: str, voter_col: str
) -> DataFrame:
    """Compute the vote count and the sign of (for - against) per group, `item` and `voter`."""
    net_votes = "sum(CASE vote WHEN 'for' THEN 1 WHEN 'against' THEN -1 ELSE 0 END)"
    valid_df = votes_df.where(f"{voter_col} IS NOT NULL")
    grouped = valid_df.groupBy(
        group_col, F.col(item_col).alias("item"), F.col(voter_col).alias("voter")
    )
    return grouped.agg(
        F.expr(f"int(sign({net_votes})) AS side"), F.expr("count(*) AS votes")
    )


def inner_products(vectors_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the inner `product` for each pair of voters `a` <= `b` that share an item."""
    stances_df = vectors_df.selectExpr(
        "*", "side > 0 AS in_favour", "abs(side) AS weight"
    )
    pairs_df = pair_counts(stances_df, [group_col], diagonal=True)
    return pairs_df.selectExpr(group_col, "a", "b", "2 * same - both AS product")


def principal_axes(
    vectors_df: DataFrame, group_col: str, max_voters: int = MAX_VOTERS
) -> DataFrame:
    """Compute each voter's loadings on the first two principal components of their group's votes.

    These are the leading right singular vectors of the items-by-voters matrix, after subtracting
    each item's mean. Signs are chosen so the largest-magnitude entry is positive, with ties broken
    by voter order. An axis with zero variance is null.

    Each group is decomposed in a single task, so the job fails if a group exceeds `max_voters`.
    """

    def compute_group_axes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products_pdf = pd.concat(_enforce_voter_limit(batches, max_voters))
        voters, gram = to_gram_matrix(products_pdf)
        axes = dict(zip(AXES, _leading_axes(gram, len(AXES))))
        yield pd.DataFrame(
            {group_col: products_pdf[group_col].iloc[0], "voter": voters, **axes}
        )

    schema = f"{group_col} {dict(vectors_df.dtypes)[group_col]}, voter string, axis_1 double, axis_2 double"
    return (
        inner_products(vectors_df, group_col)
        .groupBy(group_col)
        .applyInPandas(compute_group_axes, schema)
    )


def to_gram_matrix(products_pdf: pd.DataFrame) -> tuple[pd.Index, np.ndarray]:
    """Convert one group's `inner_products` to a sorted voter index and a symmetric Gram matrix."""
    voters = pd.Index(sorted(products_pdf["a"].unique()))
    row_idx = voters.get_indexer(products_pdf["a"])
    col_idx = voters.get_indexer(products_pdf["b"])
    gram = np.zeros((len(voters), len(voters)))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = products_pdf["product"]
    return voters, gram


def _enforce_voter_limit(
    batches: Iterator[pd.DataFrame], max_voters: int
) -> Iterator[pd.DataFrame]:
    """Yield a group's batches, checking `max_voters` incrementally to fail before memory runs out."""
    voters: set[str] = set()
    for batch in batches:
        voters.update(batch["a"], batch["b"])
        if len(voters) > max_voters:
            raise ValueError(
                f"a group has over {max_voters} voters; raise max_voters to allow it"
            )
        yield batch


def _leading_axes(gram: np.ndarray, num_axes: int) -> np.ndarray:
    centred = gram - gram.mean(axis=0) - gram.mean(axis=1, keepdims=True) + gram.mean()
    eigenvalues, eigenvectors = np.linalg.eigh(centred)
    tolerance = 16 * np.finfo(float).eps * len(gram) * gram.max()
    axes = np.full((num_axes, len(gram)), np.nan)
    for i, eigenvector in enumerate(
        eigenvectors.T[eigenvalues > tolerance][::-1][:num_axes]
    ):
        magnitude = np.abs(eigenvector)
        max_idx = np.argmax(magnitude > magnitude.max() - 1e-9)
        axes[i] = eigenvector * np.sign(eigenvector[max_idx])
    return axes
