"""Partition groups into task-sized tiles for pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrepot.scaling.keyed import MaterializedTable


def replicate_to_tiles(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    weight: Column,
    target_slice_weight: int,
    is_reference: Column | None = None,
) -> DataFrame:
    """Hash-partition groups into slices of about ``target_slice_weight`` and replicate rows to tiles.

    A group's tile (``low``, ``high``) contains those two slices, and ``slice`` identifies which one
    a row is in. A pair from different slices shares exactly one tile; a pair from the same slice
    belongs to the tile where ``low`` equals ``high``. A typical group is one tile and not replicated.

    Rows matching ``is_reference`` do not need to be compared with each other. They go into separate
    slices with negative ids, which are paired only with non-reference slices.
    """
    is_reference = F.lit(False) if is_reference is None else is_reference

    def count_slices(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, weight).otherwise(0)) / target_slice_weight
        )

    slice_counts = df.groupBy(*keys).agg(
        count_slices(~is_reference).alias("n"), count_slices(is_reference).alias("m")
    )
    n_query_slices = F.coalesce("n", F.lit(1))
    n_reference_slices = F.coalesce("m", F.lit(0))
    reference_slice = F.when(
        is_reference, -1 - F.pmod(F.xxhash64(id_col), n_reference_slices)
    )
    first_paired_slice = F.when(is_reference, 0).otherwise(-n_reference_slices)
    return (
        MaterializedTable(slice_counts.filter("n > 1 OR m > 0"))
        .join_to(df, keys, "left")
        .filter(n_query_slices > 0)
        .withColumn(
            "slice",
            reference_slice.otherwise(F.pmod(F.xxhash64(id_col), n_query_slices)),
        )
        .withColumn(
            "other", F.explode(F.sequence(first_paired_slice, n_query_slices - 1))
        )
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .drop("n", "m", "other")
    )
