"""Skew-tolerant joins between a fact table and a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from entrepot.scaling.joins import MAX_BROADCAST_BYTES, join_null_safe
from entrepot.scaling.skew import MIN_SLICE_ROWS, find_skewed_groups
from entrepot.storage.workspace import checkpoint_df

# Fixed size of each value in Spark's row format, excluding string and collection contents.
SLOT_BYTES = 8


class MaterializedTable:
    """A checkpointed DataFrame whose measured size determines the join strategy.

    The optimizer estimates an aggregate to be about as large as its input, so it would shuffle the
    other side of a join before learning the actual size.
    """

    def __init__(self, df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES):
        self.rows = checkpoint_df(df)
        (size,) = self.rows.agg(
            F.sum(_estimate_value_bytes(F.struct("*"), df.schema))
        ).first()
        self.is_empty = size is None
        self._is_small = self.is_empty or size <= max_broadcast_bytes

    def join_to(
        self, fact_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Null-safe join ``fact_df`` (left) to this table, using a broadcast or salted join."""
        if self._is_small:
            return join_null_safe(fact_df, F.broadcast(self.rows), keys, how)
        fact_df, lookup_df = salted(fact_df, keys, self.rows, keys)
        lookup_df = lookup_df.withColumnRenamed("_table_salt", "_salt")
        return join_null_safe(fact_df, lookup_df, [*keys, "_salt"], how).drop("_salt")


def salted(
    fact_df: DataFrame,
    fact_keys: Sequence[str],
    lookup_df: DataFrame,
    lookup_keys: Sequence[str],
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Add the join keys ``_salt`` (facts) and ``_table_salt`` (lookup) to split skewed keys.

    Fact rows with a skewed key are distributed across its slices, and the matching lookup rows are
    replicated to each slice. Adaptive query execution only splits partitions of hundreds of
    megabytes, and by default not at all if a downstream operator relies on the partitioning.
    """
    skew = find_skewed_groups(fact_df, fact_keys, min_slice_rows=min_slice_rows)
    if skew is None:
        return fact_df.withColumn("_salt", F.lit(0)), lookup_df.withColumn(
            "_table_salt", F.lit(0)
        )
    num_slices = F.coalesce("_slices", F.lit(1))
    fact_df = join_null_safe(fact_df, skew.table, fact_keys, "left")
    lookup_df = join_null_safe(
        lookup_df, skew.table.toDF(*lookup_keys, "_slices"), lookup_keys, "left"
    )
    # A retried task processes the same rows, so the partition ID is a deterministic salt.
    fact_df = fact_df.withColumn("_salt", F.spark_partition_id() % num_slices)
    lookup_df = lookup_df.withColumn(
        "_table_salt", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return fact_df.drop("_slices"), lookup_df.drop("_slices")


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StringType() | BinaryType():
            data_bytes = F.octet_length(value)
        case StructType():
            data_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            )
        case ArrayType():
            sizes = F.transform(
                value, lambda element: _estimate_value_bytes(element, dtype.elementType)
            )
            data_bytes = F.aggregate(
                sizes, F.lit(0).cast("long"), lambda total, size: total + size
            )
        case MapType():
            key_bytes = _estimate_value_bytes(
                F.map_keys(value), ArrayType(dtype.keyType)
            )
            data_bytes = key_bytes + _estimate_value_bytes(
                F.map_values(value), ArrayType(dtype.valueType)
            )
        case _:
            data_bytes = F.lit(0)
    return F.coalesce(data_bytes, F.lit(0)).cast("long") + SLOT_BYTES
