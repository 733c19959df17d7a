"""Tests for bin completion against exhaustive search, and for packing against the tokenizer."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from entrepot.llm.bin_completion import best_fit_decreasing, bin_completion, lower_bound
from entrepot.llm.packing import (
    PIECES_PER_POOL,
    SEARCH_STEPS_PER_POOL,
    pack,
    assemble_sequences,
    tokenize_into_pieces,
)
from entrepot.llm.pretokens import resolve_vocabulary_path
from entrepot.sources.metadata import create_metadata_df
from tests.llm.corpora import EDGE_CASE_ROWS, with_clashing_columns
from tests.llm.test_token_counts import library

VOCABULARY = "word_bpe_49k.json"


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count, using bitmask DP to minimise (bin count, last bin's load)."""
    best = [(0, capacity)] + [(len(sizes) + 1, 0)] * (2 ** len(sizes) - 1)
    for subset in range(len(best)):
        num_bins, load = best[subset]
        for bit, size in enumerate(sizes):
            candidate = (
                (num_bins, load + size)
                if load + size <= capacity
                else (num_bins + 1, size)
            )
            best[subset | 1 << bit] = min(best[subset | 1 << bit], candidate)
    return best[-1][0]


def assert_valid_packing(
    bins: list[list[int]], sizes: list[int], capacity: int
) -> None:
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def assert_contiguous_offsets(rows, capacity: int) -> None:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (
        zip(*sorted(pieces), strict=True) for pieces in sequences.values()
    ):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity


def test_completed_search_is_optimal_and_often_beats_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(300):
        low, high = rng.choice([(1, 100), (20, 50), (15, 45), (25, 40)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(6, 9))]
        bins = bin_completion(sizes, 100, max_steps=10**6)
        assert_valid_packing(bins, sizes, 100)
        assert lower_bound(sizes, 100) <= len(bins) == optimal_bin_count(sizes, 100)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 100))
    assert num_improved >= 10


@pytest.mark.parametrize("max_steps", [0, 50, 20_000])
def test_step_limited_search_is_no_worse_than_best_fit(max_steps):
    rng = random.Random(1)
    sizes = [rng.randint(600, 2100) for _ in range(1500)] + [1] * 2000
    bins = bin_completion(sizes, 4096, max_steps)
    assert_valid_packing(bins, sizes, 4096)
    assert len(bins) <= len(best_fit_decreasing(sizes, 4096))


def test_search_closes_most_of_optimality_gap_on_full_pool():
    rng = random.Random(2)
    sizes = [rng.randint(600, 2100) for _ in range(PIECES_PER_POOL)]
    min_bins = lower_bound(sizes, 4096)
    best_fit_bins = len(best_fit_decreasing(sizes, 4096))
    bins = bin_completion(sizes, 4096, SEARCH_STEPS_PER_POOL)
    assert_valid_packing(bins, sizes, 4096)
    assert len(bins) - min_bins < (best_fit_bins - min_bins) / 3


def test_sequences_contain_all_pieces_of_edge_case_rows(odd_docs):
    packed_df = pack(
        tokenize_into_pieces(odd_docs, resolve_vocabulary_path(VOCABULARY), 512, 1),
        512,
        pool_pieces=60,
    )
    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_ROWS:
        token_ids = [*library(VOCABULARY)(text or ""), 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 512)):
            piece_tokens = np.array(token_ids[start : start + 512], "<u4")
            expected[
                doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    rows = packed_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == expected
    assert_contiguous_offsets(rows, 512)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_pack_uses_bin_completion_and_preserves_columns(spark):
    lengths_df = create_metadata_df(
        spark, [(n,) for n in (5, 4, 3, 3, 3, 2)], "length int"
    )
    rows = pack(with_clashing_columns(lengths_df), 10).collect()
    assert_contiguous_offsets(rows, 10)
    assert len({row.sequence_id for row in rows}) == 2
    assert {(row.row, row.number) for row in rows} == {("mine", "mine")}


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark, no_docs):
    assert (
        pack(
            tokenize_into_pieces(no_docs, resolve_vocabulary_path(VOCABULARY), 8, 1), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(create_metadata_df(spark, [(9,), (None,), (8,)], "length int"), 8)
