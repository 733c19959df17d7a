"""Exact token counts from a two-tier lookup of pre-token lengths, without shuffling pre-tokens.

The first tier is a broadcast table of the most frequent pre-tokens in a sample. Misses fall back to
the worker-local cache, and only cache misses reach the tokenizer library. The sample affects
performance but never the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from entrepot.llm.corpus import (
    iter_text_chunks,
    sample_for_tuning,
    select_texts,
    with_text_columns,
)
from entrepot.llm.hash_table import HashTable
from entrepot.llm.pretokens import broadcast_vocabulary, get_worker_encoder
from entrepot.llm.spans import group_sums

# Caps the lookup table at 3 MB, regardless of corpus size.
MAX_FREQUENT_PRETOKENS = 1 << 17
SAMPLE_ROWS = 5000
SAMPLE_TASKS = 4

PRETOKENS_SCHEMA = pa.schema(
    {"hash": pa.int64(), "length": pa.int64(), "count": pa.int64()}
)


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    max_pretokens: int = MAX_FREQUENT_PRETOKENS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``n_tokens``, the number of token ids the tokenizer library produces for each full text.

    No BOS or EOS token is added, and special token strings in the text get the library's default
    handling. Null and empty texts have 0 tokens.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    table = _build_frequent_pretoken_table(
        sample_for_tuning(select_texts(docs), sample_rows), vocabulary, max_pretokens
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        (table.keys, table.values)
    )

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        encoder = get_worker_encoder(vocabulary)
        pretokens = encoder.split(texts)
        hashes = pretokens.hashes()
        lengths = HashTable(*broadcast_table.value).get(hashes)
        misses = np.flatnonzero(lengths < 0)
        _, lengths[misses] = encoder.lookup(pretokens, misses, hashes[misses])
        return {"n_tokens": group_sums(lengths, pretokens.offsets)}

    return with_text_columns(docs, count_batch, "n_tokens long")


def _build_frequent_pretoken_table(
    sample: DataFrame, vocabulary: Broadcast, max_entries: int
) -> HashTable:
    """Build the lookup table from a few tasks, each emitting up to ``max_entries`` repeated pre-tokens."""

    def find_frequent_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(vocabulary)
        top_k = PRETOKENS_SCHEMA.empty_table()
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            pretokens = encoder.split(texts)
            hashes, first_indices, counts = np.unique(
                pretokens.hashes(), True, return_counts=True
            )
            is_repeated = counts > 1
            _, lengths = encoder.lookup(
                pretokens, first_indices[is_repeated], hashes[is_repeated]
            )
            columns = [hashes[is_repeated].view(np.int64), lengths, counts[is_repeated]]
            top_k = _top_pretokens(
                pa.concat_tables([top_k, pa.table(columns, schema=PRETOKENS_SCHEMA)]),
                max_entries,
            )
        yield from top_k.to_batches()

    ddl = ", ".join(f"{name} long" for name in PRETOKENS_SCHEMA.names)
    top_k = _top_pretokens(
        sample.repartition(SAMPLE_TASKS)
        .mapInArrow(find_frequent_pretokens, ddl)
        .toArrow(),
        max_entries,
    )
    table = HashTable.empty(max_entries, np.int32)
    table.put(top_k["hash"].to_numpy().view(np.uint64), top_k["length"].to_numpy())
    return table


def _top_pretokens(pretokens: pa.Table, max_entries: int) -> pa.Table:
    groups = pretokens.group_by(["hash", "length"], use_threads=False)
    totals = groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
    return (
        totals.select(PRETOKENS_SCHEMA.names)
        .sort_by([("count", "descending")])
        .slice(0, max_entries)
    )
