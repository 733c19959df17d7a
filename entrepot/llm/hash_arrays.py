"""A lookup table from hashes to counts, stored as sorted arrays that workers memory-map.

Each shard covers an equal range of the hash space. Within that range the next 16 bits of a hash
select a bucket and the following 32 are stored. Since shard size is bounded, about one lookup in
10^8 collides with another key, regardless of table size. Most keys share the same few rows of
counts, so the rows are dictionary-encoded and each key stores only a row index.

Each file contains consecutive shards and is searched as a whole. The file count is capped, so the
lookup cost and the number of memory mappings do not grow with the table.
"""

from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrepot.llm.exchange import Exchange, Run, get_shard_ids
from entrepot.llm.spans import counts_to_offsets
from entrepot.storage.files import SharedPath
from entrepot.storage.workspace import releasing_shuffles

NUM_BUCKETS = 1 << 16
MAX_FILES = 256

# Shard header: shard ID, size in bytes, key count and row count.
HEADER_FIELDS = 4


def write_hash_arrays(exchange: Exchange, runs: DataFrame, path: str) -> None:
    """Write the combined runs to ``path``, which must not exist, rounding values to integers."""

    def encode_shard(shard_id: int, run: Run) -> pa.RecordBatch:
        # Drop the last padding byte to make room for the newline that the writer appends.
        return pa.record_batch(
            {"content": [_encode(shard_id, exchange.shards, run)[:-1]]}
        )

    shards = exchange.gather(
        runs, encode_shard, "content binary", -(-exchange.shards // MAX_FILES)
    )
    # The text writer preserves raw bytes and uses Spark's commit protocol.
    with releasing_shuffles(runs.sparkSession):
        shards.select(F.col("content").cast("string")).write.text(
            path, compression="none"
        )


@dataclass
class HashArrays:
    """A handle to a stored table that can be captured in task closures."""

    location: str
    shards: int
    width: int
    _mapped: list["_File"] = field(default_factory=list, repr=False)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, num_shards: int, width: int
    ) -> "HashArrays":
        """Open the table in place on mounted storage; otherwise each executor fetches a copy."""
        location = SharedPath(spark, path).mounted_path()
        if location is None:
            spark.sparkContext.addFile(SharedPath(spark, path).uri(), recursive=True)
            location = path.rpartition("/")[2]
        return cls(location, num_shards, width)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is not in the table."""
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        shard_ids = get_shard_ids(sorted_hashes, self.shards)
        buckets, keys = _split_hashes(sorted_hashes, self.shards)
        rows = np.zeros((len(hashes), self.width), np.int64)
        for file in self._files():
            file_slice = slice(
                *np.searchsorted(
                    shard_ids, np.int32([file.shards.start, file.shards.stop])
                )
            )
            matches, matched_rows = file.search(
                shard_ids[file_slice], buckets[file_slice], keys[file_slice]
            )
            rows[order[file_slice][matches]] = matched_rows
        return rows

    def distinct_rows(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows of counts and the number of keys that map to each."""
        for file in self._files():
            if shard_id in file.shards:
                return file.distinct_rows(shard_id)
        return np.zeros((0, self.width), np.int64), np.zeros(0, np.int64)

    def _files(self) -> list["_File"]:
        if not self._mapped:
            paths = Path(SparkFiles.getRootDirectory(), self.location).iterdir()
            part_files = [
                path for path in paths if path.match("part-*") and path.stat().st_size
            ]
            self._mapped = [_File(path, self.width) for path in part_files]
        return self._mapped


class _File:
    """Typed views of a memory-mapped file, with the start offsets of each shard's arrays."""

    def __init__(self, path: Path, width: int):
        content = np.asarray(np.memmap(path, np.uint8, "r"))
        longs = content.view(np.int64)
        self._words = content.view(np.uint32)
        self._row_at = np.lib.stride_tricks.sliding_window_view(longs, width)
        self._word_at_byte = np.ndarray(
            len(content) - 3, np.uint32, content, strides=(1,)
        )
        self._width = width

        layouts, start = {}, 0
        while start < len(longs):
            shard_id, size, key_count, row_count = longs[
                start : start + HEADER_FIELDS
            ].tolist()
            rows_offset = start + HEADER_FIELDS
            buckets_offset = 2 * (rows_offset + row_count * width)
            indices_offset = 4 * (buckets_offset + NUM_BUCKETS + 1 + key_count)
            index_bytes = np.min_scalar_type(row_count).itemsize
            layouts[shard_id] = (
                key_count,
                rows_offset,
                buckets_offset,
                indices_offset,
                index_bytes,
            )
            start += size // 8
        self.shards = range(min(layouts), max(layouts) + 1)
        columns = np.array(
            [layouts.get(shard_id, (0,) * 5) for shard_id in self.shards]
        ).T
        (
            self._key_count,
            self._rows,
            self._buckets,
            self._numbers,
            self._number_bytes,
        ) = columns

    def search(
        self, shard_ids: np.ndarray, buckets: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and rows of the keys found by a vectorized binary search of buckets."""
        local_shards = (shard_ids - self.shards.start).astype(np.int64)
        buckets_offset = self._buckets[local_shards]
        keys_offset = buckets_offset + NUM_BUCKETS + 1
        position = keys_offset + self._words[buckets_offset + buckets]
        end = keys_offset + np.minimum(
            self._words[buckets_offset + buckets + 1], self._key_count[local_shards]
        )
        for power in reversed(range(int((end - position).max(initial=0)).bit_length())):
            probe = position + ((1 << power) - 1)
            position += (
                (probe < end) & (self._words.take(probe, mode="clip") < keys)
            ) * (1 << power)
        matches = np.flatnonzero(
            (position < end) & (self._words.take(position, mode="clip") == keys)
        )
        return (
            matches,
            self._row_at[
                self._row_starts(
                    local_shards[matches], (position - keys_offset)[matches]
                )
            ],
        )

    def distinct_rows(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        local_shard = shard_id - self.shards.start
        key_indices = np.arange(self._key_count[local_shard])
        starts, counts = np.unique(
            self._row_starts(local_shard, key_indices), return_counts=True
        )
        return self._row_at[starts], counts

    def _row_starts(
        self, local_shards: np.ndarray | int, key_indices: np.ndarray
    ) -> np.ndarray:
        index_bytes = self._number_bytes[local_shards]
        words = self._word_at_byte[
            self._numbers[local_shards] + key_indices * index_bytes
        ]
        return (
            self._rows[local_shards]
            + (words & ((1 << 8 * index_bytes) - 1)) * self._width
        )


def _split_hashes(hashes: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    within_shard = hashes * np.uint64(num_shards)
    buckets = (within_shard >> np.uint64(48)).view(np.int64)
    return buckets, (within_shard >> np.uint64(16)).astype(np.uint32)


def _encode(shard_id: int, num_shards: int, run: Run) -> bytes:
    """Serialize a shard as its header, distinct rows, bucket offsets, keys, row indices and padding."""
    buckets, keys = _split_hashes(run.hashes, num_shards)
    counts = np.rint(
        run.values, out=np.empty(run.values.shape, np.int64), casting="unsafe"
    )
    row_type = pa.binary(counts[0].nbytes)
    encoded = pa.Array.from_buffers(row_type, len(keys), [None, pa.py_buffer(counts)])
    encoded = encoded.dictionary_encode()
    row_count = len(encoded.dictionary)
    arrays = [
        np.frombuffer(
            encoded.dictionary.buffers()[1], np.int64, row_count * counts.shape[1]
        ),
        counts_to_offsets(np.bincount(buckets, minlength=NUM_BUCKETS)).astype(
            np.uint32
        ),
        keys,
        encoded.indices.to_numpy().astype(np.min_scalar_type(row_count)),
    ]
    size = 8 * (HEADER_FIELDS + sum(array.nbytes for array in arrays) // 8 + 2)
    header = np.array([shard_id, size, len(keys), row_count], np.int64)
    return b"".join(array.tobytes() for array in [header, *arrays]).ljust(size, b"\0")
