"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from entrepot.llm import jaccard_join, prefix_tree
from entrepot.llm.cliques import links_within
from entrepot.llm.components import connected_components
from entrepot.llm.jaccard_join import JaccardJoin
from entrepot.llm.prefix_tree import PrefixTree, WeightedSets
from entrepot.llm.shingles import HOT_FREQUENCY_BUCKET, build_ordered_sets
from entrepot.llm.spans import counts_to_offsets
from entrepot.sources.metadata import create_metadata_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    ascii_lower,
    create_numbered_documents_df,
    generate_text,
    words_of,
)


def reference_classes(rows, width=5, threshold=Fraction(3, 4)) -> Counter:
    shingle_sets = []
    for _, text, *_ in rows:
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    neighbours = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a & b and len(a & b) >= threshold * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    classes = Counter()
    for i, (doc_id, *_) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[j] for j in frontier)) - visited
        ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        classes[
            doc_id, len(shingle_sets[i]), min(ids, default=None), len(neighbours[i])
        ] += 1
    return classes


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate documents by editing earlier ones, so that many pairs are near the threshold."""
    rng = random.Random(seed)
    passage = generate_text(99, 40).split()
    texts = [
        generate_text(n, rng.randrange(8, 120)).split() + passage * (n % 2)
        for n in range(12)
    ]
    while len(texts) < 220:
        words = list(rng.choice(texts[rng.randrange(len(texts)) :]))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = [f"edit{rng.randrange(30)}"]
        texts.append(words)
    ids = rng.sample(range(1000), len(texts))
    return [
        (doc_id, " ".join(words), "web")
        for doc_id, words in zip(ids, texts, strict=True)
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(shard_text_bytes=20_000, hot_sets=40, slice_tokens=3000),
        JaccardJoin(width=2, threshold=0.9, shard_text_bytes=50_000),
    ],
    ids=["default", "hot-and-tiled", "other-similarity"],
)
def test_links_and_components_match_brute_force(spark, join):
    rows = generate_near_duplicates(0)
    expected = reference_classes(rows, join.width, Fraction(str(join.threshold)))
    assert (
        Counter(map(tuple, join.classes(create_documents_df(spark, rows)).collect()))
        == expected
    )


def test_near_duplicate_clusters_are_linked_exactly_and_mostly_via_cliques(
    spark, monkeypatch
):
    rng = random.Random(1)
    rows = []
    clique_row_counts = []
    for doc_id in range(300):
        words = generate_text(doc_id % 2, 200).split() + generate_text(9, 30).split()
        for position in rng.sample(
            range(230), 2 if doc_id < 240 else rng.randrange(3, 8)
        ):
            words[position] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words), "web"))
    rows += rows[:20]

    def spy_links_within(cliques):
        clique_row_counts.append(cliques.count())
        return links_within(cliques)

    monkeypatch.setattr(jaccard_join, "links_within", spy_links_within)
    classes_df = JaccardJoin(slice_tokens=10_000).classes(
        create_documents_df(spark, rows)
    )
    assert Counter(map(tuple, classes_df.collect())) == reference_classes(rows)
    assert 235 <= clique_row_counts[0] < 280


def test_templated_documents_link_only_through_short_documents(spark):
    body_lengths = [1 + n % 5 if n < 10 else 18 + n % 15 for n in range(150)]
    texts = [
        f"{generate_text(0, 104)} {generate_text(1 + n // 2, length)} {n}"
        for n, length in enumerate(body_lengths)
    ]
    classes_df = JaccardJoin(slice_tokens=5000).classes(
        create_numbered_documents_df(spark, texts)
    )
    assert Counter(map(tuple, classes_df.collect())) == reference_classes(
        list(enumerate(texts))
    )


def test_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u v", "p q r s t u v w x"]
    actual = sorted(
        map(
            tuple,
            JaccardJoin().classes(create_numbered_documents_df(spark, texts)).collect(),
        )
    )
    assert actual == [(0, 3, 0, 1), (1, 4, 0, 1), (2, 3, 2, 0), (3, 5, 3, 0)]


def test_classes_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert Counter(
        map(tuple, JaccardJoin().classes(odd_docs).collect())
    ) == reference_classes(EDGE_CASE_ROWS)
    assert JaccardJoin().classes(no_docs).count() == 0


def test_deduplicate_keeps_one_unchanged_row_per_class(odd_docs):
    rows = odd_docs.collect()
    deduplicated_df = JaccardJoin().deduplicate(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    duplicates = [rows[index] for index in (1, 3, 5, 11)]
    assert Counter(deduplicated_df.collect()) == Counter(rows) - Counter(duplicates)


def test_shared_passage_collapses_to_one_token_unless_hot(spark):
    docs_df = create_numbered_documents_df(
        spark,
        [f"{generate_text(0, 104)} end{n}" for n in range(30)]
        + [generate_text(1, 100)],
    )
    collapsed_rows = build_ordered_sets(
        docs_df, 5, Fraction(3, 4), 10_000, hot_sets=1000
    ).collect()
    assert [row.weights for row in collapsed_rows] == [[100]] * 30
    hot_row = build_ordered_sets(
        docs_df, 5, Fraction(3, 4), 10_000, hot_sets=20
    ).first()
    assert [token >> 56 for token in hot_row.tokens] == [HOT_FREQUENCY_BUCKET] * 100


@pytest.mark.parametrize("seed", range(20))
def test_prefix_tree_finds_pairs_whose_first_common_token_is_owned(monkeypatch, seed):
    monkeypatch.setattr(prefix_tree, "PROBE_TABLE_BYTES", 200)
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 9, 8)
    is_owned = rng.random(8) < 0.7
    token_sets = [
        np.sort(rng.choice(8, rng.integers(1, 9), replace=False)) for _ in range(60)
    ]
    sizes = np.array([weights[tokens].sum() + rng.integers(3) for tokens in token_sets])
    offsets = counts_to_offsets([len(tokens) for tokens in token_sets])
    tree = PrefixTree(
        WeightedSets(np.concatenate(token_sets), offsets, weights, sizes), range(60)
    )
    links = tree.links(np.arange(60), Fraction(3, 4), is_owned)
    expected = []
    for a, b in ((a, b) for a in range(60) for b in range(a + 1)):
        common = np.intersect1d(token_sets[a], token_sets[b])
        if (
            7 * weights[common].sum() >= 3 * (sizes[a] + sizes[b])
            and is_owned[common[0]]
        ):
            expected.append((a, b))
    assert (
        sorted((a, b) for a, neighbours in links for b in neighbours.tolist())
        == expected
    )


def test_long_path_is_one_connected_component(spark):
    nodes = random.Random(0).sample(range(1000), 60)
    edges = [*zip(nodes, nodes[1:], strict=False), (2000, 2001)]
    roots = dict(
        connected_components(
            create_metadata_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert len({roots[node] for node in nodes}) == 1
    assert roots[2000] == roots[2001] != roots[nodes[0]]
