"""Run an iterative algorithm on many independent networks.

Once flows are aggregated per country pair, a network has at most one edge per pair, regardless of
input size. Spark partitions the edges by network in one shuffle, and each task processes batches
of complete networks as arrays. Network size is checked at runtime: a network too large for a task
falls back to a distributed implementation with one join per iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.scaling.keyed import MaterializedTable
from entrepot.session import shuffle_partitions
from entrepot.storage.workspace import checkpoint_df

# Enough for a complete directed graph of 1,000 countries.
MAX_EDGES_PER_TASK = 1_000_000

# Small networks are batched together until the batch reaches this many edges.
EDGES_PER_BATCH = 200_000


@dataclass(frozen=True)
class Nodes:
    """The nodes of a batch, indexed from 0 and ordered by network, then label."""

    network: np.ndarray
    label: np.ndarray

    def __len__(self) -> int:
        return len(self.label)

    def sum(
        self, node_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum edge weights per node, given each edge's node index. Count edges if unweighted."""
        return np.bincount(node_indices, weights, minlength=len(self))

    def network_sum(self, values: np.ndarray | None = None) -> np.ndarray:
        """Return, for each node, its network's sum of ``values``, or its node count if omitted."""
        return np.bincount(self.network, values)[self.network]


class NetworkBatch:
    """The edges of several complete networks. ``network`` is each edge's 0-based network index."""

    def __init__(self, edges: pa.Table, keys: Sequence[str], offsets: np.ndarray):
        self._edges = edges
        self._keys = edges.select(keys).take(offsets)
        self.network = np.repeat(
            np.arange(len(offsets)), np.diff(offsets, append=len(edges))
        )

    def __getitem__(self, column: str) -> np.ndarray:
        return self._edges[column].to_numpy()

    def nodes(self, *columns: str) -> tuple[Nodes, *tuple[np.ndarray, ...]]:
        """Return the distinct nodes in ``columns``, followed by each column as node indices."""
        labels, codes = np.unique(
            np.concatenate([self[c] for c in columns]), return_inverse=True
        )
        composite_keys = np.tile(self.network, len(columns)) * len(labels) + codes
        unique_keys, node_indices = np.unique(composite_keys, return_inverse=True)
        nodes = Nodes(unique_keys // len(labels), labels[unique_keys % len(labels)])
        return nodes, *np.split(node_indices, len(columns))

    def result(self, network: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Build a result table with the keys of each row's ``network``, followed by ``columns``."""
        keys = self._keys.take(network)
        return pa.table(
            {**dict(zip(keys.column_names, keys.columns, strict=True)), **columns}
        )


@dataclass(frozen=True)
class NetworkAlgorithm:
    """An algorithm's NumPy and join implementations. Both return ``keys`` and the ``ddl`` columns."""

    keys: Sequence[str]
    ddl: str
    on_arrays: Callable[[NetworkBatch], pa.Table]
    by_joins: Callable[[DataFrame], DataFrame]

    def run(self, edges: DataFrame, max_edges: int = MAX_EDGES_PER_TASK) -> DataFrame:
        keys = list(self.keys)
        edges = checkpoint_df(edges)
        oversized_keys = (
            edges.groupBy(keys).count().filter(F.col("count") > max_edges).select(keys)
        )
        if oversized_keys.isEmpty():
            return self._in_tasks(edges)
        oversized_keys = MaterializedTable(oversized_keys)
        oversized_results = self.by_joins(
            checkpoint_df(oversized_keys.join_to(edges, keys, "left_semi"))
        )
        return self._in_tasks(
            oversized_keys.join_to(edges, keys, "left_anti")
        ).unionByName(oversized_results)

    def _in_tasks(self, edges: DataFrame) -> DataFrame:
        types = dict(edges.dtypes)
        ddl = ", ".join([*(f"{key} {types[key]}" for key in self.keys), self.ddl])
        return (
            edges.repartition(shuffle_partitions(edges.sparkSession), *self.keys)
            .sortWithinPartitions(*self.keys)
            .mapInArrow(
                partial(_solve_partition, keys=self.keys, solve=self.on_arrays), ddl
            )
        )


def rebatch_by_network(
    sorted_edges: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    size: int = EDGES_PER_BATCH,
) -> Iterator[NetworkBatch]:
    """Regroup Arrow batches, whose boundaries are arbitrary, so that no network is split."""
    buffer, rows_added = [], 0
    for record_batch in sorted_edges:
        buffer.append(record_batch)
        rows_added += len(record_batch)
        if rows_added >= size:
            edges = pa.Table.from_batches(buffer)
            offsets = _find_network_starts(edges, keys)
            if len(offsets) > 1:
                yield NetworkBatch(edges[: offsets[-1]], keys, offsets[:-1])
            buffer = edges[offsets[-1] :].to_batches()
            rows_added = 0
    if buffer:
        edges = pa.Table.from_batches(buffer)
        yield NetworkBatch(edges, keys, _find_network_starts(edges, keys))


def _solve_partition(
    sorted_edges: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    solve: Callable[[NetworkBatch], pa.Table],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_network(sorted_edges, keys):
        yield from solve(batch).to_batches()


def _find_network_starts(edges: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(edges[key][1:], edges[key][:-1]).to_numpy() for key in keys
    ]
    return np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
