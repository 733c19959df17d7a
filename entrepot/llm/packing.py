"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by bin completion.
Every pool has the same length distribution as the corpus, so the overhead is about one partially
filled sequence per pool, and skew in sources or lengths cannot overload a task.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entrepot.functions.columns import named
from entrepot.llm.bin_completion import bin_completion
from entrepot.llm.corpus import iter_text_chunks, columns_except, prepare_text_for_udf
from entrepot.llm.pretokens import Encoder, broadcast_vocabulary, get_worker_encoder
from entrepot.llm.spans import counts_to_offsets, positions_in_groups
from entrepot.storage.workspace import materialize_to_parquet

PIECES_PER_POOL = 4096
SEARCH_STEPS_PER_POOL = 100_000

PIECES_SCHEMA = "piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, vocabulary_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Each output row has the ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset,
    its ``length``, and its token ``ids`` as little-endian uint32. A null or empty text yields one
    piece containing only ``eos_id``. Every input row yields pieces, regardless of its ``doc_id``.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    texts_df = docs.select("doc_id", prepare_text_for_udf(docs))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, batch_texts in (batch.columns for batch in batches):
            for chunk in iter_text_chunks(batch_texts):
                yield _build_piece_batch(
                    doc_ids, chunk, get_worker_encoder(vocabulary), capacity, eos_id
                )
                doc_ids = doc_ids[len(chunk) :]

    return texts_df.mapInArrow(
        tokenize_partition, f"doc_id {texts_df.dtypes[0][1]}, {PIECES_SCHEMA}"
    )


def pack(
    pieces_df: DataFrame,
    capacity: int,
    pool_pieces: int = PIECES_PER_POOL,
    search_steps: int = SEARCH_STEPS_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Each row's ``length`` must be between 1 and ``capacity``. Every row is assigned, and no pool uses
    more sequences than best-fit decreasing would; ``search_steps`` only limits the search for a
    tighter packing.
    """
    passthrough_columns = map(
        named, columns_except(pieces_df, ["sequence_id", "offset"])
    )
    numbered_df = pieces_df.select(
        F.struct(*passthrough_columns).alias("row"), F.monotonically_increasing_id()
    )
    # Materialize so that the generated row ids are stable across task retries.
    materialized_df = materialize_to_parquet(numbered_df.toDF("row", "number"))
    has_valid_length = F.col("row.length").between(1, capacity)
    total_count, valid_count = materialized_df.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        sequence_indices, offsets = _pack_pieces(
            pool["length"].to_pylist(), capacity, search_steps
        )
        sequence_ids = sequence_indices + (key[0].as_py() << 32)
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = (
        StructType([materialized_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        materialized_df.withColumn("length", F.col("row.length"))
        .groupBy(F.pmod(F.xxhash64("number"), F.lit(total_count // pool_pieces + 1)))
        .applyInArrow(lambda key, pool: pack_pool(key, pool), output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``offsets`` where attention should reset."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, texts: pa.Array, encoder: Encoder, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_ids, offsets = encoder.ids(texts)
    token_ids = np.insert(token_ids, offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
    piece_indices = positions_in_groups(piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    byte_offsets = (token_ids.itemsize * counts_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _pack_pieces(
    lengths: list[int], capacity: int, search_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    rows_by_length = defaultdict(list)
    for row_index, length in enumerate(lengths):
        rows_by_length[length].append(row_index)
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    for bin_index, bin_lengths in enumerate(
        bin_completion(lengths, capacity, search_steps)
    ):
        row_indices = [rows_by_length[length].pop() for length in bin_lengths]
        sequence_indices[row_indices], offsets[row_indices] = (
            bin_index,
            counts_to_offsets(bin_lengths)[:-1],
        )
    return sequence_indices, offsets
