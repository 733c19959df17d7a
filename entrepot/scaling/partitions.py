"""Repartitioning helpers that ensure enough parallelism for small and large inputs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from entrepot.scaling.joins import estimate_size_bytes

# Spark's default minimum split size for a file scan.
MIN_SPLIT_BYTES = 4 << 20

# Below this compressed input size, task startup overhead outweighs the extra parallelism.
MIN_BYTES_PER_TASK = 512 << 10

# A task can sort or aggregate this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 400_000


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use all cores, before expensive per-row work.

    Larger scans are returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    scan_partitions = size_bytes // MIN_SPLIT_BYTES + 1
    target_partitions = min(cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(target_partitions)
        if target_partitions >= 2 * scan_partitions
        else df
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``keys``, scaling the number of partitions with ``row_count``.

    Adaptive query execution sizes partitions by compressed bytes, which greatly understates the
    memory that narrow rows need, and never exceeds the session's shuffle partition count.
    """
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(row_count / (cores * ROWS_PER_TASK)), *keys)
