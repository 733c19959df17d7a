"""Gravity model of trade: bilateral trade grows with the size of both countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrepot.operators.selections import (
    filter_cross_border,
    filter_positive_flows,
    sum_value_by,
)

# Log values with a variance below this are constant up to floating-point noise.
MIN_VARIANCE = 1e-24

# The regressors are collinear if one leaves less than this share of the other's variance unexplained.
MIN_INDEPENDENT_SHARE = 1e-11


def fit_gravity_regression(flows: DataFrame) -> DataFrame:
    """Per year, regress log route value on the log of the exporter's and importer's total trade.

    With two regressors, OLS has a closed form in six covariances, so one aggregation fits all years.
    Years with no unique solution or no variance in the target get null estimates.
    """
    observations = sum_value_by(
        filter_cross_border(filter_positive_flows(flows)), "t", "i", "j"
    ).select(
        "t",
        F.log("value").alias("y"),
        F.log(F.sum("value").over(Window.partitionBy("t", "i"))).alias("x"),
        F.log(F.sum("value").over(Window.partitionBy("t", "j"))).alias("m"),
    )
    covariance_pairs = ("xx", "mm", "yy", "xm", "xy", "my")
    moments = observations.groupBy("t").agg(
        F.count("*").alias("routes"),
        *(F.avg(name).alias(name) for name in "xmy"),
        *(F.covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )
    xx, mm, yy, xm, xy, my = map(F.col, covariance_pairs)
    determinant = xx * mm - xm * xm
    has_variance = F.least(xx, mm, yy) > MIN_VARIANCE
    is_solvable = has_variance & (determinant > MIN_INDEPENDENT_SHARE * xx * mm)
    slopes = {
        "exporter_elasticity": F.when(is_solvable, (xy * mm - my * xm) / determinant),
        "importer_elasticity": F.when(is_solvable, (my * xx - xy * xm) / determinant),
    }
    exporter_slope, importer_slope = map(F.col, slopes)
    return moments.withColumns(slopes).select(
        *("t", "routes"),
        (F.col("y") - exporter_slope * F.col("x") - importer_slope * F.col("m")).alias(
            "intercept"
        ),
        *slopes,
        F.try_divide(exporter_slope * xy + importer_slope * my, yy).alias("r_squared"),
    )
