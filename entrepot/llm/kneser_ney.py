"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Each text is tokenized into ASCII-lowercased words followed by an end token. No n-grams are pruned.
Training takes one pass and one shuffle per order, starting with the highest. Lower-order statistics
count *distinct* higher-order n-grams, so each occurrence of a higher-order n-gram with count c
contributes 1/c. This makes every statistic a plain sum per hash, which allows map-side aggregation
and avoids collecting all continuations of a frequent context in a single partition.

Scoring needs no shuffle. Workers memory-map the model files and share them through the page cache.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrepot.llm.corpus import (
    iter_text_chunks,
    get_corpus_size,
    select_texts,
    with_text_columns,
)
from entrepot.llm.exchange import (
    RUN_TEXT_BYTES,
    RUNS_SCHEMA,
    SHARD_TEXT_BYTES,
    Exchange,
    Run,
)
from entrepot.llm.hash_arrays import HashArrays, write_hash_arrays
from entrepot.llm.spans import (
    GOLDEN_GAMMA,
    group_sums,
    mix64,
    counts_to_offsets,
    positions_in_groups,
    split_words,
)
from entrepot.storage.files import SharedPath
from entrepot.storage.workspace import scratch_path

START, END = np.uint64(1), np.uint64(2)

# Statistics stored per n-gram: its raw count, its number of distinct preceding tokens and, as a
# context, the sum of its continuations' adjusted counts and how many of those are 1, 2 and 3+. The
# highest order stores only the raw count, which also serves as its adjusted count.
COUNT, ADJUSTED, CONTEXT_TOTAL = 0, 1, 2
CONTINUATION_COLUMNS = slice(3, 6)
NUM_STATISTICS = 6

# Fallback for corpora too small to estimate discounts from.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

MANIFEST_FILE = "model.json"
SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramTotals:
    """Totals for one order. ``with_count[n]`` counts the n-grams with adjusted count ``n + 1``."""

    occurrences: int
    distinct: int
    adjusted: int
    with_count: list[int]

    def discounts(self) -> np.ndarray:
        """Return the discounts for adjusted counts of 0, 1, 2, and 3 or more."""
        n = self.with_count
        if all(n):
            scale = n[0] / (n[0] + 2 * n[1])
            estimates = [c - (c + 1) * scale * n[c] / n[c - 1] for c in (1, 2, 3)]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *DEFAULT_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """A persisted n-gram model with a lookup table and totals for each order, unigrams first."""

    tables: list[HashArrays]
    tallies: list[NgramTotals]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        path: str | None = None,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> "LanguageModel":
        """Count all n-grams in ``docs`` and save the model to ``path`` or the shared scratch folder.

        Duplicate texts are counted every time they occur. A model trained on no documents gives
        every text a score of 0.
        """
        if order < 1:
            raise ValueError(f"The order must be at least 1, not {order}")
        spark = docs.sparkSession
        path = path or scratch_path(spark, "language-model")
        manifest = SharedPath(spark, f"{path}/{MANIFEST_FILE}")
        if manifest.exists():
            raise FileExistsError(f"There is a model at {path} already")
        num_shards = get_corpus_size(docs)[1] // shard_text_bytes + 1
        tables, order_totals, entries = [], [], []
        for ngram_order in range(order, 0, -1):
            higher_order_table = tables[0] if tables else None
            exchange = Exchange(
                num_shards,
                NUM_STATISTICS if higher_order_table else 1,
                np.float64,
                _sum_by_hash,
            )
            folder = f"{ngram_order}-grams-{uuid.uuid4().hex}"
            write_hash_arrays(
                exchange,
                _count_ngrams(docs, ngram_order, higher_order_table, exchange),
                f"{path}/{folder}",
            )
            tables.insert(
                0,
                HashArrays.open(spark, f"{path}/{folder}", num_shards, exchange.width),
            )
            order_totals.insert(0, _compute_ngram_totals(spark, tables[0]))
            entries.insert(
                0, [folder, num_shards, exchange.width, asdict(order_totals[0])]
            )
        manifest.publish(json.dumps(entries).encode())
        return cls(tables, order_totals)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the model that :meth:`train` saved at ``path``."""
        entries = json.loads(SharedPath(spark, f"{path}/{MANIFEST_FILE}").read_bytes())
        tables = [
            HashArrays.open(spark, f"{path}/{folder}", *shape)
            for folder, *shape, _ in entries
        ]
        return cls(tables, [NgramTotals(**totals) for *_, totals in entries])

    @property
    def train_tokens(self) -> int:
        return self.tallies[0].occurrences

    @property
    def vocabulary_size(self) -> int:
        return self.tallies[0].distinct

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each text's log10 probability as ``score``, and its per-token ``perplexity``.

        ``n_tokens`` includes the end token, so it is 1 for a null or empty text. ``n_known`` counts
        the tokens seen in training; all others map to a single unknown token. ``unigram_score`` is
        the log10 probability under add-one smoothed unigrams, a baseline that ignores word order.
        """
        return with_text_columns(docs, self._score_texts, SCORES_SCHEMA)

    def _score_texts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        tokens = _Tokens.of(texts)
        ngrams = tokens.ngrams(len(self.tables))
        stats = self.tables[0].lookup(ngrams[0])
        unigram_counts = stats[:, COUNT]
        uniform_prob = 1 / (self.vocabulary_size + 1)
        probs = _interpolate(
            stats, self._empty_context(), self.tallies[0], uniform_prob
        )
        for table, totals, hashes in zip(
            self.tables[1:], self.tallies[1:], ngrams[1:], strict=True
        ):
            context_stats = np.roll(stats, 1, axis=0)
            stats = table.lookup(hashes)
            probs = _interpolate(stats, context_stats, totals, probs)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return group_sums(values * (tokens.depth > 0), tokens.offsets)

        add_one_probs = (unigram_counts + 1) / (
            self.train_tokens + self.vocabulary_size + 1
        )
        n_tokens = np.diff(tokens.offsets) - 1
        score = sum_per_text(np.log10(probs))
        return {
            "n_tokens": n_tokens,
            "n_known": sum_per_text(unigram_counts > 0),
            "unigram_score": sum_per_text(np.log10(add_one_probs)),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }

    def _empty_context(self) -> np.ndarray:
        totals = self.tallies[0]
        n1, n2 = totals.with_count[:2]
        return np.array([[0, 0, totals.adjusted, n1, n2, totals.distinct - n1 - n2]])


@dataclass(frozen=True)
class _Tokens:
    """Token hashes for a batch of texts, each wrapped in start and end tokens.

    ``depth`` is a token's position within its text, with the start token at 0.
    """

    hashes: np.ndarray
    depth: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = split_words(pc.ascii_lower(texts))
        offsets = counts_to_offsets(words.counts() + 2)
        hashes = np.full(offsets[-1], END)
        hashes[offsets[:-1]] = START
        hashes[np.arange(len(words.starts)) + 2 * words.owners() + 1] = words.hashes()
        return cls(hashes, positions_in_groups(words.counts() + 2), offsets)

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the hash of the n-gram ending at each token, for every n up to ``order``.

        N-grams that extend past the start of their text are never counted, so their lookups miss.
        """
        ngrams = [mix64(self.hashes)]
        for _ in range(1, order):
            ngrams.append(mix64(np.roll(ngrams[-1], 1) * GOLDEN_GAMMA + ngrams[0]))
        return ngrams


def _get_adjusted_counts(stats: np.ndarray) -> np.ndarray:
    return stats[:, ADJUSTED if stats.shape[1] == NUM_STATISTICS else COUNT]


def _interpolate(
    stats: np.ndarray,
    context_stats: np.ndarray,
    totals: NgramTotals,
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Interpolate discounted counts with ``lower_order_probs``; unseen contexts back off fully."""
    discounts = totals.discounts()
    counts = _get_adjusted_counts(stats)
    context_totals = context_stats[:, CONTEXT_TOTAL]
    backoff_mass = np.einsum(
        "ij,j->i", context_stats[:, CONTINUATION_COLUMNS], discounts[1:]
    )
    smoothed_counts = (
        counts - discounts[np.minimum(counts, 3)] + backoff_mass * lower_order_probs
    )
    return np.where(
        backoff_mass > 0,
        smoothed_counts / np.maximum(context_totals, 1),
        lower_order_probs,
    )


def _count_ngrams(
    docs: DataFrame,
    order: int,
    higher_order_table: HashArrays | None,
    exchange: Exchange,
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_chunks(batch["text"], RUN_TEXT_BYTES):
                yield exchange.send(
                    _emit_occurrence_counts(
                        _Tokens.of(texts), order, higher_order_table
                    )
                )

    return select_texts(docs).mapInArrow(count_partition, RUNS_SCHEMA)


def _emit_occurrence_counts(
    tokens: _Tokens, order: int, higher_order_table: HashArrays | None
) -> Run:
    """Return each occurrence's contribution to its n-gram's statistics, for the given order."""
    ngrams = tokens.ngrams(order + 1 if higher_order_table else order)
    end_indices = np.flatnonzero(tokens.depth >= order - 1)
    positions = tokens.depth[end_indices]
    values = np.zeros(
        (len(end_indices), NUM_STATISTICS if higher_order_table else 1), order="F"
    )
    values[:, COUNT] = positions > 0
    if higher_order_table:
        higher_stats = higher_order_table.lookup(ngrams[order])
        weights = (tokens.depth >= order) / np.maximum(higher_stats[:, COUNT], 1)
        # An n-gram at the start of a text has no preceding token, so it uses its raw count.
        values[:, ADJUSTED] = np.where(
            positions >= order, weights[end_indices], positions > 0
        )
        next_weights = np.roll(weights, -1)[end_indices]
        next_counts = np.roll(_get_adjusted_counts(higher_stats), -1)[end_indices]
        values[:, CONTEXT_TOTAL] = next_weights * next_counts
        values[
            np.arange(len(end_indices)), CONTEXT_TOTAL + np.clip(next_counts, 1, 3)
        ] = next_weights
    return Run(ngrams[order - 1][end_indices], values)


def _sum_by_hash(run: Run) -> Run:
    hashes, group_ids = np.unique(run.hashes, return_inverse=True)
    sums = np.empty((len(hashes), run.values.shape[1]))
    for column in range(sums.shape[1]):
        sums[:, column] = np.bincount(group_ids, run.values[:, column])
    return Run(hashes, sums)


def _compute_ngram_totals(spark: SparkSession, table: HashArrays) -> NgramTotals:
    columns = [
        "occurrences",
        "distinct",
        "adjusted",
        "once",
        "twice",
        "thrice",
        "four_times",
    ]

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            stats, key_counts = table.distinct_rows(shard)
            adjusted = _get_adjusted_counts(stats)
            terms = [
                stats[:, COUNT],
                adjusted > 0,
                adjusted,
                *(adjusted == n for n in (1, 2, 3, 4)),
            ]
            yield pa.record_batch([[int(key_counts @ term)] for term in terms], columns)

    shard_totals_df = spark.range(table.shards).mapInArrow(
        aggregate_shards, ", ".join(f"{c} long" for c in columns)
    )
    occurrences, distinct, adjusted, *counts_of_counts = shard_totals_df.agg(
        *map(F.sum, columns)
    ).first()
    return NgramTotals(occurrences, distinct, adjusted, counts_of_counts)
