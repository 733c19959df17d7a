"""All-pairs row comparison for a sparse matrix, computed as a blocked matrix product.

A self-join on the shared column would shuffle one row for every pair of entries in that column.
Instead, matrix rows are hashed into fixed-size blocks and each task combines a pair of blocks in
memory. Tasks emit only the results for each pair of rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.session import shuffle_partitions


@dataclass(frozen=True)
class Tile:
    """Two blocks as dense matrices over the same columns, with their sorted row labels.

    ``diagonal`` is True when both are the same block.
    """

    left: np.ndarray
    right: np.ndarray
    left_labels: pa.Array
    right_labels: pa.Array
    diagonal: bool


def map_tiles(
    entries_df: DataFrame,
    within: Sequence[str],
    blocks: int,
    compare: Callable[[Tile], pa.Table],
    ddl: str,
) -> DataFrame:
    """Apply ``compare`` to every unordered pair of blocks, grouped by the ``within`` columns.

    ``entries_df`` has one ``weight`` per ``row`` and ``column`` label. ``ddl`` is the output schema
    of ``compare``; the ``within`` columns are appended to it.
    """

    def process_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        *group_values, low, high = key
        columns = tile["column"].unique()
        left, left_labels = _to_dense_matrix(
            tile.filter(pc.field("block") == low), columns
        )
        right, right_labels = _to_dense_matrix(
            tile.filter(pc.field("block") == high), columns
        )
        result = compare(
            Tile(left, right, left_labels, right_labels, diagonal=low == high)
        )
        for name, value in zip(within, group_values, strict=True):
            result = result.append_column(name, pa.repeat(value, len(result)))
        return result

    group_fields = [
        f"{name} {dtype}" for name, dtype in entries_df.dtypes if name in within
    ]
    tile_keys = [*within, "low", "high"]
    return (
        entries_df.withColumn("block", F.pmod(F.xxhash64("row"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*tile_keys, "block", "row", "column", "weight")
        .repartition(shuffle_partitions(entries_df.sparkSession), *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(process_tile, ", ".join([ddl, *group_fields]))
    )


def compute_block_count(label_count: int, labels_per_block: int) -> int:
    """Return the number of blocks needed for about ``labels_per_block`` labels each."""
    return max(1, math.ceil(label_count / labels_per_block))


def _to_dense_matrix(
    entries: pa.Table, columns: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    labels = entries["row"].unique().sort()
    indices = pc.index_in(entries["row"], labels), pc.index_in(
        entries["column"], columns
    )
    matrix = np.zeros((len(labels), len(columns)))
    matrix[tuple(index.to_numpy() for index in indices)] = entries["weight"].to_numpy()
    return matrix, labels
