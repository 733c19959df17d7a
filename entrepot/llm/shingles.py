"""Convert documents to word shingle sets, encoded with a compact, globally ordered vocabulary.

A shingle unique to one set cannot contribute to an overlap, so it only counts towards the set's
size. Shingles that occur in exactly the same sets are merged into one *token*, weighted by their
count: a passage shared by two near duplicates is one token regardless of its length. Tokens are
ordered by ascending frequency. Identical sets are deduplicated by content hash throughout.

Grouping postings by shingle is by far the largest shuffle. It runs in several passes over the
texts, each handling a subset of the shingles and releasing its shuffle files before the next starts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.llm.corpus import (
    iter_text_chunks,
    get_corpus_size,
    select_texts,
    with_text_columns,
)
from entrepot.llm.exchange import RUN_TEXT_BYTES, RUNS_SCHEMA, Exchange, Run
from entrepot.llm.spans import (
    group_sums,
    mix64,
    counts_to_offsets,
    run_offsets,
    split_words,
    window_hashes,
)
from entrepot.storage.workspace import releasing_shuffles, materialize_to_parquet

ORDERED_SETS_SCHEMA = (
    "set_key long, size long, tokens array<long>, weights array<long>, "
    "cells array<long>, short_prefix long"
)

# Sampling detects hot shingles, whose posting lists are too large for one task. Each is expected to
# occur PROBE_HITS times in the sample. The threshold grows with the corpus so they fit a broadcast.
PROBE_HITS = 32
MAX_HOT_SHINGLES = 1 << 20

# A token's top byte is its frequency bucket; the other bytes identify it within that bucket.
HOT_FREQUENCY_BUCKET = 127


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingle ``hashes``, concatenated, with its set size and set key."""

    hashes: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = split_words(pc.ascii_lower(texts))
        (hashes, remaining_words), text_indices = (
            window_hashes(words, width),
            words.owners(),
        )
        keep_mask = np.zeros(len(hashes), bool)
        keep_mask[_unique_indices(hashes + mix64(text_indices.view(np.uint64)))] = True
        keep_mask &= remaining_words >= np.minimum(words.counts(), width)[text_indices]
        hashes = hashes[keep_mask]
        sizes = group_sums(keep_mask, words.offsets)
        return cls(hashes, sizes, mix64(group_sums(hashes, counts_to_offsets(sizes))))

    def postings(self) -> Run:
        """Return one posting per shingle, containing the key and size of its set."""
        set_metadata = np.column_stack([self.keys, self.sizes.view(np.uint64)])
        return Run(self.hashes, np.repeat(set_metadata, self.sizes, axis=0))


def with_set_keys(docs: DataFrame, width: int) -> DataFrame:
    """Add ``n_shingles`` and a ``set_key`` shared by documents with identical shingle sets."""

    def compute_set_columns(texts: pa.Array) -> dict[str, np.ndarray]:
        sets = ShingleSets.of(texts, width)
        return {"n_shingles": sets.sizes, "set_key": sets.keys.view(np.int64)}

    return with_text_columns(docs, compute_set_columns, "n_shingles long, set_key long")


def build_ordered_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    shard_text_bytes: int,
    hot_sets: int,
) -> DataFrame:
    """Return the distinct sets with enough shared shingles to potentially reach ``threshold``.

    ``tokens`` is sorted ascending and ``weights`` is aligned with it. The first common token of two
    similar sets lies within a prefix of each, and ``cells`` holds the join key for each prefix
    token. A token's cell is the minimum key of the sets containing it, so tokens with similar
    posting lists usually share a cell and each set is replicated to few cells. In the smaller set
    of a pair, the first common token also lies within the first ``short_prefix`` tokens.
    """
    n_rows, text_bytes = get_corpus_size(docs)
    set_exchange = Exchange(
        text_bytes // shard_text_bytes + 1, 4, np.uint64, _sum_weights
    )
    # Each shuffle hop stores a copy of its pass, so hops + 1 passes keep disk usage below one full
    # copy of the postings.
    n_passes = set_exchange.hops + 1
    shingle_exchange = Exchange(
        -(-set_exchange.shards // n_passes), 2, np.uint64, _deduplicate_postings
    )
    hot_shingles = _HotShingles.probe(
        docs, width, n_rows, max(hot_sets, text_bytes // MAX_HOT_SHINGLES)
    )

    def emit_postings(
        pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for run in _iter_postings(batches, width):
            yield shingle_exchange.send(
                hot_shingles.salted(run).part(pass_index, n_passes)
            )

    def materialize_tokens(pass_index: int) -> DataFrame:
        postings_df = select_texts(docs).mapInArrow(
            partial(emit_postings, pass_index), RUNS_SCHEMA
        )
        pass_tokens_df = shingle_exchange.gather(
            postings_df,
            lambda _, run: set_exchange.send(_tokens(run, hot_shingles)),
            RUNS_SCHEMA,
        )
        with releasing_shuffles(docs.sparkSession):
            return materialize_to_parquet(pass_tokens_df)

    tokens_df = reduce(DataFrame.union, map(materialize_tokens, range(n_passes)))
    return set_exchange.gather(
        tokens_df, partial(_build_set_batch, threshold), ORDERED_SETS_SCHEMA
    )


@dataclass(frozen=True)
class _HotShingles:
    """Sorted hot shingles, salted across all shards to avoid skew. Each gets its own token."""

    hashes: np.ndarray
    cells: np.ndarray

    @classmethod
    def probe(
        cls, docs: DataFrame, width: int, n_rows: int, hot_sets: int
    ) -> "_HotShingles":
        if n_rows <= hot_sets:
            return cls(*np.zeros((2, 0), np.uint64))

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in _iter_postings(batches, width):
                columns = [
                    column.astype(np.int64) for column in (run.hashes, run.values[:, 0])
                ]
                yield pa.record_batch(columns, ["shingle", "set_key"])

        fraction = min(1.0, PROBE_HITS / hot_sets)
        hot_table = (
            select_texts(docs.sample(fraction, seed=0))
            .mapInArrow(explode_shingles, "shingle long, set_key long")
            .groupBy("shingle")
            .agg(
                F.count_distinct("set_key").alias("sets"),
                F.min("set_key").alias("cell"),
            )
            .filter(F.col("sets") > fraction * hot_sets / 2)
            .toArrow()
        )
        hashes, cells = (
            hot_table[name].to_numpy().view(np.uint64) for name in ("shingle", "cell")
        )
        order = np.argsort(hashes)
        return cls(hashes[order], cells[order])

    def salted(self, postings: Run) -> Run:
        hashes, (indices, _) = postings.hashes.copy(), self._find(postings.hashes)
        hashes[indices] ^= postings.values[indices, 0]
        return Run(hashes, postings.values)

    def among(self, salted_postings: Run) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the salted postings and of their corresponding hot shingles."""
        return self._find(salted_postings.hashes ^ salted_postings.values[:, 0])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        insertion_points = np.searchsorted(self.hashes, hashes)
        indices = np.flatnonzero(
            self.hashes.take(insertion_points, mode="clip") == hashes
        )
        return indices, insertion_points[indices]


def _iter_postings(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Run]:
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], RUN_TEXT_BYTES):
            yield ShingleSets.of(texts, width).postings()


def _unique_indices(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    return order[run_offsets(hashes[order])[:-1]]


def _deduplicate_postings(run: Run) -> Run:
    indices = _unique_indices(run.hashes + mix64(run.values[:, 0]))
    indices = indices[np.argsort(run.hashes[indices])]
    return Run(run.hashes[indices], run.values.take(indices, axis=0))


def _tokens(postings: Run, hot_shingles: _HotShingles) -> Run:
    """Return (set size, token, cell, weight) for each shared shingle of a set, keyed by set key."""
    offsets = run_offsets(postings.hashes)
    keys = postings.values[:, 0]
    frequencies = np.diff(offsets)
    indices = np.flatnonzero(np.repeat(frequencies > 1, frequencies))
    frequencies = frequencies[frequencies > 1]
    offsets = counts_to_offsets(frequencies)
    buckets = np.minimum(3 * np.log2(frequencies), HOT_FREQUENCY_BUCKET - 1).astype(
        np.uint64
    )
    tokens = np.repeat(
        _encode_token(buckets, group_sums(mix64(keys[indices]), offsets)), frequencies
    )
    cells = np.repeat(np.minimum.reduceat(keys[indices], offsets[:-1]), frequencies)

    salted_indices, hot_indices = hot_shingles.among(postings)
    indices = np.concatenate([indices, salted_indices])
    tokens = np.concatenate(
        [
            tokens,
            _encode_token(
                np.uint64(HOT_FREQUENCY_BUCKET), hot_shingles.hashes[hot_indices]
            ),
        ]
    )
    cells = np.concatenate([cells, hot_shingles.cells[hot_indices]])
    sizes = postings.values[indices, 1]
    return Run(
        keys[indices], np.column_stack([sizes, tokens, cells, np.ones_like(sizes)])
    )


def _encode_token(frequency_bucket: np.ndarray, token_hash: np.ndarray) -> np.ndarray:
    return (frequency_bucket << np.uint64(56)) | (token_hash >> np.uint64(8))


def _sum_weights(run: Run) -> Run:
    pair_hashes = run.hashes + mix64(run.values[:, 1])
    order = np.argsort(pair_hashes)
    offsets = run_offsets(pair_hashes[order])
    keys = run.hashes[order[offsets[:-1]]]
    values = run.values[order[offsets[:-1]]]
    values[:, 3] = group_sums(run.values[order, 3], offsets)
    order = np.lexsort([values[:, 1], keys])
    return Run(keys[order], values[order])


def _build_set_batch(threshold: Fraction, _: int, run: Run) -> pa.RecordBatch:
    offsets = run_offsets(run.hashes)
    sizes, tokens, cells, weights = np.ascontiguousarray(run.values.view(np.int64).T)
    cumulative_weight = counts_to_offsets(weights)
    remaining_weight = (
        np.repeat(cumulative_weight[offsets[1:]], np.diff(offsets))
        - cumulative_weight[:-1]
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    in_prefix = remaining_weight * denominator >= sizes * numerator
    prefix_lengths = group_sums(in_prefix, offsets)
    return pa.record_batch(
        {
            "set_key": run.hashes[offsets[:-1]].view(np.int64),
            "size": sizes[offsets[:-1]],
            "tokens": pa.ListArray.from_arrays(offsets, tokens),
            "weights": pa.ListArray.from_arrays(offsets, weights),
            "cells": pa.ListArray.from_arrays(
                counts_to_offsets(prefix_lengths), cells[in_prefix]
            ),
            "short_prefix": group_sums(
                remaining_weight * (numerator + denominator) >= 2 * sizes * numerator,
                offsets,
            ),
        }
    ).filter(prefix_lengths > 0)
