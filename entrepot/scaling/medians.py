"""Per-group medians computed without collecting a group's values in a single task.

The exact and approximate variants both start from a histogram, which is partially aggregated
before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrepot.scaling.keyed import MaterializedTable
from entrepot.scaling.skew import (
    MIN_SLICE_ROWS,
    find_skewed_groups,
    with_group_positions,
)
from entrepot.storage.workspace import checkpoint_df

# Gives log-scale bins about 6% wide; fewer than 25,000 of them cover all positive doubles.
BINS_PER_LOG_UNIT = 16


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Return the row count (``group_rows``) and exact ``median`` of a positive column per group.

    Only the distinct values in the median bins are sorted.
    """
    bin_expr = F.floor(F.log(value_col) * BINS_PER_LOG_UNIT)
    median_bins = MaterializedTable(
        _find_median_bins(df, keys, value_col, bin_expr).drop("centre")
    )
    bin_keys = [*keys, "bin"]
    candidates_df = checkpoint_df(
        median_bins.join_to(df.withColumn("bin", bin_expr), bin_keys)
        .groupBy(*bin_keys, "low", "high", "group_rows", value_col)
        .count()
    )
    skew = find_skewed_groups(
        candidates_df, bin_keys, [value_col], min_slice_rows=min_slice_rows
    )
    offset = F.col("rows_before")
    frequency = F.col("count")
    return (
        with_group_positions(
            candidates_df, bin_keys, [value_col], skew, weight=frequency
        )
        .filter((offset <= F.col("high")) & (offset + frequency > F.col("low")))
        .groupBy(*keys, "group_rows")
        .agg(F.avg(value_col).alias("median"))
    )


def binned_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, width: float
) -> DataFrame:
    """Return ``group_rows`` and an approximate ``median`` per group in a single pass.

    The error is at most ``width / 2``. Unlike a quantile sketch, this is independent of row order.
    """
    median_bins_df = _find_median_bins(
        df, keys, value_col, F.floor(F.col(value_col) / width)
    )
    return median_bins_df.groupBy(*keys, "group_rows").agg(
        F.avg("centre").alias("median")
    )


def _find_median_bins(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_expr: Column
) -> DataFrame:
    """Return the one or two bins that contain each group's middle rows.

    ``centre`` is the midpoint of the bin's minimum and maximum values. ``low`` and ``high`` are the
    zero-based offsets of the middle rows from the start of the bin, and are equal when the group
    has an odd row count.
    """
    window = Window.partitionBy(*keys)
    bin_size = F.col("size")
    return (
        df.groupBy(*keys, bin_expr.alias("bin"))
        .agg(
            F.count("*").alias("size"),
            ((F.min(value_col) + F.max(value_col)) / 2).alias("centre"),
        )
        .withColumn("before", F.sum(bin_size).over(window.orderBy("bin")) - bin_size)
        .withColumn("group_rows", F.sum(bin_size).over(window))
        .withColumn("low", F.shiftright(F.col("group_rows") - 1, 1) - F.col("before"))
        .withColumn("high", F.shiftright("group_rows", 1) - F.col("before"))
        .filter((F.col("high") >= 0) & (F.col("low") < bin_size))
        .select(*keys, "bin", "centre", "low", "high", "group_rows")
    )
