"""Regressions fitted on Spark and returned as column expressions, so scoring stays in codegen."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small L2 penalty keeps the fit well-defined under collinearity or perfect separation.
REG_PARAM = 1e-3

# Slightly below the natural log of the largest double.
MAX_LOG = 700.0


def get_latest_year(flows: DataFrame) -> int:
    """Return the latest year, which models hold out for testing, or 0 if there are no flows."""
    return flows.agg(F.max("t")).first()[0] or 0


def fit_ridge_with_prior(
    train_df: DataFrame,
    prior: Mapping[str, float],
    prior_strength: float,
    label_col: str,
) -> Column:
    """Regress ``label_col`` on the features in ``prior`` in one pass and return the prediction.

    A ridge penalty of ``prior_strength`` shrinks the weights towards their prior values and the
    intercept towards 0, so the fit is well-defined for any number of training rows.
    """
    terms = [F.lit(1.0), *map(F.col, prior)]
    prior_weights = np.array([0.0, *prior.values()])
    cross_products = [
        F.zeroifnull(F.sum(a * b)) for a in terms for b in (*terms, F.col(label_col))
    ]
    moments = np.reshape(train_df.agg(*cross_products).first(), (len(terms), -1))
    regularized_gram = moments[:, :-1] + prior_strength * np.eye(len(terms))
    weights = np.linalg.solve(
        regularized_gram, moments[:, -1] + prior_strength * prior_weights
    )
    return sum(
        weight * term for weight, term in zip(weights.tolist(), terms, strict=True)
    )


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, weight: str
) -> Column:
    """Fit a logistic regression and return the predicted probability. Both boolean labels must occur."""
    data = train_df.select(
        _assemble_features(feature_cols),
        F.col(label_col).cast("double").alias("label"),
        weight,
    )
    model = LogisticRegression(weightCol=weight, regParam=REG_PARAM).fit(data)
    return logistic(_linear_predictor(model, feature_cols))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def _assemble_features(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )


def _linear_predictor(model, feature_cols: Sequence[str]) -> Column:
    terms = zip(model.coefficients.toArray().tolist(), feature_cols, strict=True)
    return sum((weight * F.col(name) for weight, name in terms), F.lit(model.intercept))
