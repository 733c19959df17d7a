"""Test SimHash against a Python reference, and block-table search against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from entrepot.llm.simhash import (
    count_near_duplicates,
    find_near_duplicate_pairs,
    with_fingerprints,
)
from entrepot.sources.metadata import create_metadata_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    create_numbered_documents_df,
    generate_text,
    words_of,
)

SPARK_HASH_SEED = 42


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    votes = [0] * 64
    for term, count in Counter(words_of((text or "").lower())).items():
        term_hash = xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED)
        weight = min(len(term), 8) * count.bit_length()
        votes = [
            votes[bit] + (weight if term_hash >> bit & 1 else -weight)
            for bit in range(64)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def clustered_fingerprints() -> list[int]:
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(300)
    ]
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_simhash(odd_docs, no_docs):
    fingerprints_df = with_fingerprints(odd_docs)
    expected = [reference_simhash(text) for _, text, _ in EDGE_CASE_ROWS]
    assert [row.fingerprint for row in fingerprints_df.collect()] == expected
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )
    assert count_near_duplicates(with_fingerprints(no_docs)).collect() == []


def test_small_edit_yields_small_hamming_distance(spark):
    texts = [generate_text(0, 1000), generate_text(0, 998), generate_text(1, 1000)]
    original, edited, unrelated = collect_column_by_id(
        with_fingerprints(create_numbered_documents_df(spark, texts)), "fingerprint"
    )
    assert (
        hamming_distance(original, edited)
        <= 3
        < 16
        <= hamming_distance(original, unrelated)
    )


@pytest.mark.parametrize("settings", [(3, 3, 1000), (3, 1, 8), (5, 2, 20)])
def test_finds_each_near_duplicate_pair_exactly_once(spark, settings):
    fingerprints = clustered_fingerprints()
    fingerprints_df = create_metadata_df(
        spark,
        [(fingerprint,) for fingerprint in [*fingerprints, None]],
        "fingerprint long",
    )
    pairs = (
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
    )
    expected = [pair for pair in pairs if pair[2] <= settings[0]]
    assert (
        sorted(
            map(tuple, find_near_duplicate_pairs(fingerprints_df, *settings).collect())
        )
        == expected
    )


def test_near_duplicate_counts_include_identical_fingerprints(spark):
    fingerprints = clustered_fingerprints()
    fingerprints_df = create_metadata_df(
        spark, enumerate([*fingerprints, None]), "doc_id long, fingerprint long"
    )
    expected = [
        sum(hamming_distance(a, b) <= 3 for b in fingerprints) - 1 for a in fingerprints
    ]
    assert collect_column_by_id(count_near_duplicates(fingerprints_df), "n_near") == [
        *expected,
        0,
    ]
