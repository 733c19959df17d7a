"""Forecast each exporter's trade per chapter one year ahead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.functions.codes import chapter_code
from entrepot.functions.measures import total
from entrepot.models.fitting import MAX_LOG, fit_ridge_with_prior
from entrepot.operators.selections import filter_positive_product_flows, sum_value_by
from entrepot.storage.versions import years_of
from entrepot.storage.workspace import checkpoint_df

# Exponential smoothing decay: the weight of each year relative to the following year.
DECAY = 0.6

# The prior is the smoothed level, damped because some series will end. More training data moves
# the fitted weights further from the prior.
PRIOR_WEIGHTS = {
    "last_level": 0.0,
    "smoothed_level": 0.85,
    "mean_level": 0.0,
    "share_active": 0.0,
}
PRIOR_STRENGTH = 10.0


def forecast_chapter_exports(flows: DataFrame) -> DataFrame:
    """Forecast the latest year from earlier years and return the forecasts alongside the actuals.

    Individual series are short and sparse, so one pooled regression on ``ln(1 + value)`` is fitted
    across all of them. It is trained to predict each earlier year from its full preceding history.
    """
    years = years_of(flows) or [0]
    features_df = checkpoint_df(_build_forecast_features(flows, years))
    test_year = years[-1]
    train_df = features_df.filter(F.col("year") < test_year)
    predicted_level = fit_ridge_with_prior(
        train_df, PRIOR_WEIGHTS, PRIOR_STRENGTH, "level"
    )
    forecast = F.expm1(F.least(F.greatest(predicted_level, F.lit(0.0)), F.lit(MAX_LOG)))
    return features_df.filter(F.col("year") == test_year).select(
        "i",
        "chapter",
        "previous_value",
        "actual_value",
        forecast.alias("forecast_value"),
    )


def _build_forecast_features(flows: DataFrame, years: list[int]) -> DataFrame:
    """Build one row per series and target ``year``, with features from the preceding years.

    Years without trade contribute 0 to the sums but count towards the age of the series.
    """
    lag = F.col("year") - F.col("t")
    level = F.col("level")
    is_past, age = lag > 0, F.max(lag)
    weighted_sum = total(level * F.pow(F.lit(DECAY), lag - 1), where=is_past)
    total_weight = (1 - F.pow(F.lit(DECAY), age)) / (1 - DECAY)
    return (
        sum_value_by(filter_positive_product_flows(flows), "i", chapter_code(), "t")
        .repartition("i", "chapter")
        .withColumn("level", F.log1p("value"))
        .withColumn("year", F.explode(F.lit(years)))
        .filter(lag >= 0)
        .groupBy("i", "chapter", "year")
        .agg(
            age.alias("age"),
            total("value", where=lag == 1).alias("previous_value"),
            total("value", where=lag == 0).alias("actual_value"),
            F.try_divide(weighted_sum, total_weight).alias("smoothed_level"),
            F.try_divide(total(level, where=is_past), age).alias("mean_level"),
            F.try_divide(F.count_if(is_past), age).alias("share_active"),
        )
        .filter(F.col("age") > 0)
        .withColumns(
            {"last_level": F.log1p("previous_value"), "level": F.log1p("actual_value")}
        )
    )
