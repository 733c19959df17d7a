"""Ordered window computations over skewed groups.

A window function processes each group in a single task. This module first samples the data to
detect groups that are too large for that. Those are range-partitioned into slices that are sorted
independently, and the slice sizes give each slice's offset within its group. Sampling affects only
the partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrepot.functions.columns import with_pushdown_barrier
from entrepot.scaling.joins import join_null_safe
from entrepot.scaling.partitions import ROWS_PER_TASK
from entrepot.session import shuffle_partitions

# Minimum rows per slice. Slices grow with the input, up to ROWS_PER_TASK, to keep the slice count
# within SLICES_PER_PARTITION times the number of shuffle partitions.
MIN_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 4
SAMPLE_ROWS_PER_SLICE = 32
MAX_SAMPLE_FRACTION = SAMPLE_ROWS_PER_SLICE / MIN_SLICE_ROWS

# Below this many slices, sorting the table is faster than sampling it, even in a single task.
MIN_SLICES_TO_SAMPLE = 4


@dataclass(frozen=True)
class SkewedGroups:
    """Groups large enough to be split into two or more slices.

    ``table`` holds each group's keys, slice count (``_slices``) and sorted slice boundaries
    (``_cuts``). There are only a few slices per task, so this table and any table with one row per
    slice can be broadcast.
    """

    table: DataFrame
    most_slices: int


@dataclass(frozen=True)
class Probe:
    """An approximate row count and a sampling function, for callers that can get these cheaply."""

    row_count: int
    sample: Callable[[float], DataFrame]

    @classmethod
    def of(cls, df: DataFrame) -> "Probe":
        return cls(df.count(), lambda fraction: df.sample(fraction, seed=0))


def find_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = (),
    probe: Probe | None = None,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> SkewedGroups | None:
    """Sample ``df`` to detect skewed groups, returning None if there are none.

    Slice boundaries are only computed when ``order_cols`` is given.
    """
    spark = df.sparkSession
    probe = probe or Probe.of(df)
    target_slices = SLICES_PER_PARTITION * shuffle_partitions(spark)
    slice_rows = max(
        min_slice_rows, min(probe.row_count // target_slices, ROWS_PER_TASK)
    )
    if probe.row_count < MIN_SLICES_TO_SAMPLE * slice_rows:
        return None

    stride = min(SAMPLE_ROWS_PER_SLICE, slice_rows)
    aggs = [F.floor(F.count("*") / stride).alias("_slices")]
    if order_cols:
        samples = F.sort_array(F.collect_list(F.struct(*order_cols)))
        aggs.append(
            F.filter(samples, lambda _, i: (i > 0) & (i % stride == 0)).alias("_cuts")
        )
    sample_df = probe.sample(stride / slice_rows)
    groups_df = sample_df.groupBy(*keys).agg(*aggs).filter(F.col("_slices") >= 2)
    arrow_table = groups_df.toArrow()
    if arrow_table.num_rows == 0:
        return None
    skew_df = spark.createDataFrame(arrow_table, groups_df.schema)
    return SkewedGroups(
        F.broadcast(skew_df) if keys else skew_df,
        pc.max(arrow_table["_slices"]).as_py(),
    )


def with_group_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    skew: SkewedGroups | None,
    weight: Column | None = None,
    gather: Callable[[DataFrame, Sequence[str]], DataFrame] = lambda df, _: df,
) -> DataFrame:
    """Add each row's position in its group. ``order_cols`` must have no ties within a group.

    ``rows_before`` counts the preceding rows, weighted by ``weight``. ``successor`` holds the next
    row's ``order_cols`` and is null for the last row. ``gather`` is a repartitioning hook that
    receives the DataFrame and the window partition keys.
    """
    weight = F.lit(1) if weight is None else weight
    sort_key = F.struct(*order_cols)
    if skew is None:
        return gather(df, keys).withColumns(_places(keys, order_cols, weight, sort_key))

    sliced_df = with_slices(df, keys, sort_key, skew)
    slice_keys = [*keys, "_slice"]
    slice_positions = _places(keys, ["_slice"], F.col("_weight"), F.col("_first"))
    offsets_df = (
        sliced_df.filter(F.col("_slices").isNotNull())
        .groupBy(slice_keys)
        .agg(F.sum(weight).alias("_weight"), F.min(sort_key).alias("_first"))
        .select(
            *slice_keys,
            slice_positions["rows_before"].alias("_before_slice"),
            slice_positions["successor"].alias("_after_slice"),
        )
    )
    row_positions = _places(slice_keys, order_cols, weight, sort_key)
    sliced_df = gather(sliced_df.drop("_slices"), slice_keys)
    return join_null_safe(
        sliced_df, F.broadcast(offsets_df), slice_keys, "left"
    ).select(
        *df.columns,
        (row_positions["rows_before"] + F.coalesce("_before_slice", F.lit(0))).alias(
            "rows_before"
        ),
        F.coalesce(row_positions["successor"], "_after_slice").alias("successor"),
    )


def _places(
    keys: Sequence[str], order_cols: Sequence[str], weight: Column, sort_key: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        "rows_before": F.sum(weight).over(cumulative_window) - weight,
        "successor": F.lead(sort_key).over(window),
    }


def with_slices(
    df: DataFrame, keys: Sequence[str], sort_key: Column, skew: SkewedGroups
) -> DataFrame:
    """Add ``_slice`` by binary search over the group's boundaries; null for non-skewed groups.

    If ``keys`` is empty, the whole table is treated as one group.
    """
    if keys:
        sliced_df = join_null_safe(df, skew.table, keys, "left")
    else:
        sliced_df = df.withColumns(
            {c: skew.table.select(c).scalar() for c in skew.table.columns}
        )
    sliced_df = sliced_df.withColumn("_slice", F.when(F.col("_cuts").isNotNull(), 0))
    for power in reversed(range(skew.most_slices.bit_length())):
        candidate = F.col("_slice") + 2**power
        meets_boundary = F.get("_cuts", candidate - 1) <= sort_key
        # Each step references the previous one three times, so inlining would grow exponentially.
        index = with_pushdown_barrier(
            F.when(meets_boundary, candidate).otherwise(F.col("_slice"))
        )
        sliced_df = sliced_df.withColumn("_slice", index)
    return sliced_df.drop("_cuts")
