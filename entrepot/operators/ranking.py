"""Ranking operators that round values so floating-point noise does not affect the order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrepot.functions.measures import round_amount


def row_number_by_value(
    value_col: str, ties: Sequence[str], within: Sequence[str]
) -> Column:
    """Number each group's rows from 1, by ``value_col`` descending and then ``ties`` ascending."""
    order_by = [round_amount(value_col).desc(), *ties]
    return F.row_number().over(Window.partitionBy(*within).orderBy(order_by))


def top_n_per_group(
    df: DataFrame,
    count: int,
    value_col: str,
    ties: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Return the top ``count`` rows per group, with ``pos``. Spark limits groups pre-shuffle."""
    return df.withColumn("pos", row_number_by_value(value_col, ties, within)).filter(
        F.col("pos") <= count
    )


def top_n(df: DataFrame, count: int, value_col: str, ties: Sequence[str]) -> DataFrame:
    """Return the top ``count`` rows overall, with ``pos`` first. Each task keeps only that many."""
    top_rows = df.orderBy(round_amount(value_col).desc(), *ties).limit(count)
    return add_position(top_rows, -round_amount(value_col), *ties)


def add_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Prepend a 1-based ``pos`` column ordered by ``order_by``. For small report sections only."""
    entry = F.struct(F.struct(*order_by).alias("order"), F.struct("*").alias("row"))
    sorted_entries = F.sort_array(F.collect_list(entry))
    return (
        df.agg(sorted_entries.alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias("pos"), "col.row.*")
    )
