"""Predict which exporter-importer-product links will still be active next year."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrepot.models.fitting import fit_logistic, logistic
from entrepot.operators.selections import filter_positive_product_flows, sum_value_by
from entrepot.schemas import LINK_KEY
from entrepot.storage.workspace import checkpoint_df

FEATURES = ("size", "log_years_active", "share_active", "continued", "history_unknown")

# Fallback size coefficient, in log-odds, when the model cannot be fitted. Larger links last longer.
PRIOR_SIZE_SLOPE = 0.5


def predict_link_survival(flows: DataFrame) -> DataFrame:
    """Return ``survival_chance`` and the outcome for each link active in the second-to-last year.

    Fits a logistic regression on link size and history, using all earlier year-to-year transitions.
    """
    first_year, test_year = flows.agg(F.min("t"), F.max("t")).fillna(0).first()
    link_years = checkpoint_df(
        _build_link_year_features(flows, first_year).filter(F.col("t") < test_year)
    )
    probability = _fit_survival_model(link_years, last_known=test_year - 2)
    return link_years.filter(F.col("t") == test_year - 1).select(
        *LINK_KEY,
        F.col("value").alias("previous_value"),
        "survived",
        probability.alias("survival_chance"),
    )


def _build_link_year_features(flows: DataFrame, first_year: int) -> DataFrame:
    """Build one row per link and active year, with features that use no future data.

    Features are quantized so that the training set aggregates to a few thousand weighted rows.
    """
    link_window = Window.partitionBy(*LINK_KEY).orderBy("t")
    year = F.col("t")
    years_active = F.row_number().over(link_window)
    return sum_value_by(filter_positive_product_flows(flows), *LINK_KEY, "t").select(
        *(*LINK_KEY, "t", "value"),
        F.lead("t").over(link_window).eqNullSafe(year + 1).alias("survived"),
        _quantize(F.log1p("value"), 4).alias("size"),
        _quantize(F.log(years_active), 8).alias("log_years_active"),
        _quantize(years_active / (year - first_year + 1), 8).alias("share_active"),
        F.lag("t")
        .over(link_window)
        .eqNullSafe(year - 1)
        .cast("double")
        .alias("continued"),
        (year == first_year).cast("double").alias("history_unknown"),
    )


def _quantize(feature: Column, steps_per_unit: int) -> Column:
    return F.rint(feature * steps_per_unit) / steps_per_unit


def _fit_survival_model(link_years: DataFrame, last_known: int) -> Column:
    """Train on years up to ``last_known`` and return the survival probability expression."""
    labelled_df = link_years.filter(F.col("t") <= last_known)
    training_df = checkpoint_df(labelled_df.groupBy(*FEATURES, "survived").count())
    class_counts = dict(training_df.groupBy("survived").agg(F.sum("count")).collect())
    if len(class_counts) == 2:
        return fit_logistic(training_df, FEATURES, "survived", weight="count")
    log_odds = math.log(
        (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
    )
    (mean_size,) = link_years.agg(F.avg("size")).first()
    return logistic(log_odds + PRIOR_SIZE_SLOPE * (F.col("size") - mean_size))
