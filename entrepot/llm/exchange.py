"""Group billions of hashes by shuffling them as sorted, compressed runs.

Shuffling one Spark row per n-gram costs more than twice the size of the text. Instead, each task
sorts and pre-aggregates a chunk's hashes and emits one delta-encoded row per hash range, using
about six bytes per hash, excluding its values.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from entrepot.llm.memory import release_memory
from entrepot.llm.spans import run_offsets

RUNS_SCHEMA = "address int, run binary"

# Bytes of source text whose n-grams go into one sorted run and one shard, respectively.
RUN_TEXT_BYTES = 6 << 20
SHARD_TEXT_BYTES = 10 << 20

# A higher fan-out would make runs too short to compress. Larger shard counts use additional
# shuffle stages (hops), each of which merges and pre-aggregates its input.
FAN_OUT = 2048


@dataclass(frozen=True)
class Run:
    """Unsigned 64-bit ``hashes``, with one row of ``values`` per hash."""

    hashes: np.ndarray
    values: np.ndarray

    def part(self, partition_id: int, num_partitions: int) -> "Run":
        """Return one hash partition. Equal hashes stay together; each partition spans all shards."""
        indices = np.flatnonzero(
            self.hashes % np.uint64(num_partitions) == partition_id
        )
        return Run(self.hashes[indices], self.values.take(indices, axis=0))


ShardFunction = Callable[[int, Run], pa.RecordBatch]


def get_shard_ids(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each hash to one of ``num_shards`` equal ranges of the hash space."""
    shift = np.uint64(32)
    factor = np.uint64(num_shards)
    carry = ((hashes & np.uint64(0xFFFFFFFF)) * factor) >> shift
    return (((hashes >> shift) * factor + carry) >> shift).astype(np.int32)


@dataclass(frozen=True)
class Exchange:
    """Shuffles hashes into ``shards`` groups, co-locating equal hashes.

    Each hash has ``width`` values of an eight-byte ``dtype``. ``combine`` sorts a run by hash and
    aggregates matching entries; it is applied before and after every hop.
    """

    shards: int
    width: int
    dtype: type
    combine: Callable[[Run], Run]
    fan_out: int = FAN_OUT

    @property
    def hops(self) -> int:
        """The number of shuffles needed to route a hash to its shard."""
        return next(
            hop for hop in itertools.count(1) if self.fan_out**hop >= self.shards
        )

    def send(self, run: Run) -> pa.RecordBatch:
        """Combine ``run`` and serialize it as ``RUNS_SCHEMA`` rows. Must be called in a task."""
        # A retried task processes the same rows, so its partition ID is a deterministic salt.
        return self._deal(1, TaskContext.get().partitionId(), self.combine(run))

    def gather(
        self, runs: DataFrame, reducer: ShardFunction, ddl: str, per_task: int = 1
    ) -> DataFrame:
        """Shuffle the runs and apply ``reducer`` to each shard's ID and combined run.

        Each task processes ``per_task`` consecutive shards sequentially.
        """
        for hop in range(1, self.hops):
            runs = self._received(
                runs, hop, partial(self._deal, hop + 1), RUNS_SCHEMA, per_task=1
            )
        return self._received(runs, self.hops, reducer, ddl, per_task)

    def _layout(self, hop: int) -> tuple[int, int]:
        """Return the number of hash ranges after a hop and the number of salts per range."""
        num_ranges = min(self.shards, self.fan_out**hop)
        return num_ranges, -(-self.shards // num_ranges)

    def _received(
        self, runs: DataFrame, hop: int, reducer: ShardFunction, ddl: str, per_task: int
    ) -> DataFrame:
        def merge_runs(group: pa.Table) -> pa.Table:
            release_memory()
            run = self.combine(self._unpack(group["run"]))
            return pa.Table.from_batches([reducer(group["address"][0].as_py(), run)])

        return (
            runs.selectExpr("*", f"int(address DIV {per_task}) AS task")
            .repartitionById(-(-math.prod(self._layout(hop)) // per_task), "task")
            .groupBy("task", "address")
            .applyInArrow(merge_runs, ddl)
        )

    def _deal(self, hop: int, salt: int, run: Run) -> pa.RecordBatch:
        num_ranges, num_salts = self._layout(hop)
        range_ids = get_shard_ids(run.hashes, num_ranges)
        offsets = run_offsets(range_ids)
        compressor = zstandard.ZstdCompressor(level=1)
        frames = []
        for start, end in zip(offsets, offsets[1:], strict=False):
            deltas = np.diff(run.hashes[start:end], prepend=np.uint64(0))
            # Group bytes by significance so that the deltas' leading zeros compress well.
            byte_planes = deltas.view(np.uint8).reshape(-1, 8).T
            frames.append(
                compressor.compress(
                    byte_planes.tobytes() + run.values[start:end].tobytes()
                )
            )
        addresses = range_ids[offsets[:-1]] * num_salts + salt % num_salts
        return pa.record_batch(
            {"address": addresses, "run": pa.array(frames, pa.binary())}
        )

    def _unpack(self, column: pa.ChunkedArray) -> Run:
        frames = [compressed.as_buffer() for compressed in column]
        counts = [
            zstandard.frame_content_size(frame) // (8 + 8 * self.width)
            for frame in frames
        ]
        run = Run(
            np.empty(sum(counts), np.uint64),
            np.empty((sum(counts), self.width), self.dtype),
        )
        decompressor = zstandard.ZstdDecompressor()
        start = 0
        for frame, count in zip(frames, counts, strict=True):
            raw = decompressor.decompress(frame)
            byte_planes = np.frombuffer(raw, np.uint8, 8 * count).reshape(8, count)
            values = np.frombuffer(raw, self.dtype, offset=8 * count)
            run.hashes[start : start + count] = np.cumsum(
                byte_planes.T.copy().view(np.uint64)
            )
            run.values[start : start + count] = values.reshape(count, self.width)
            start += count
        return run
