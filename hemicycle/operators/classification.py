"""Binary classification with MLlib logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.sources.scratch import materialized


def fit_logistic_regression(
    training_df: DataFrame, label_col: str, prior_precision: float = 4.0
) -> Column:
    """Fit a model and return an expression for the probability of `label_col` given `features`.

    The label must be boolean and `features` an array. The coefficients have a Gaussian prior (L2
    regularization), whose effect shrinks as the training set grows. Unless both classes are
    present, the result is the Laplace-smoothed positive rate, which is 0.5 for empty input.
    """
    with materialized(
        training_df.selectExpr("features", f"double({label_col}) AS label")
    ) as examples_df:
        count, positives = examples_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if positives in (0, count):
            return F.lit((positives + 1) / (count + 2))
        estimator = LogisticRegression(regParam=prior_precision / count, tol=1e-4)
        model = estimator.fit(
            examples_df.withColumn("features", array_to_vector(F.col("features")))
        )
    weights = model.coefficients.toArray()
    weighted_features = (
        F.col("features")[i] * weight for i, weight in enumerate(weights)
    )
    return 1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept))))
