"""Tests for the Kneser-Ney language model against a dictionary-based textbook implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from entrepot.llm import hash_arrays
from entrepot.llm.kneser_ney import DEFAULT_DISCOUNTS, LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    ascii_lower,
    create_numbered_documents_df,
    words_of,
)

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order, raw_counts = order, Counter()
        for tokens in map(self.tokens, texts):
            for end in range(2, len(tokens) + 1):
                raw_counts.update(
                    tokens[start:end] for start in range(max(0, end - order), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.words = {
            ngram[0]: count for ngram, count in raw_counts.items() if len(ngram) == 1
        }
        self.after = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            adjusted = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = adjusted
            counts_of_counts[len(ngram)][adjusted] += 1
        self.discounts = {
            length: self.estimate(n) for length, n in counts_of_counts.items()
        }
        self.totals = {
            context: sum(counts.values()) for context, counts in self.after.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context) + 1][min(c, 3)] for c in counts.values()
            )
            for context, counts in self.after.items()
        }

    @staticmethod
    def tokens(text):
        return (START, *words_of(ascii_lower(text)), END)

    @staticmethod
    def estimate(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = (
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            )
            if min(discounts) > 0:
                return (0, *discounts)
        return (0, *DEFAULT_DISCOUNTS)

    def probability(self, context, word):
        backoff_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 1)
        )
        if context not in self.after:
            return backoff_prob
        count = self.after[context].get(word, 0)
        discounted_count = count - self.discounts[len(context) + 1][min(count, 3)]
        return (discounted_count + self.freed[context] * backoff_prob) / self.totals[
            context
        ]

    def score(self, text):
        tokens = self.tokens(text)
        contexts = [
            tokens[max(0, i - self.order + 1) : i] for i in range(1, len(tokens))
        ]
        return sum(map(math.log10, map(self.probability, contexts, tokens[1:])))


def generate_markov_texts(seed: int, count: int) -> list[str]:
    """Generate texts in which each word depends on the previous two."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [0, int(rng.paretovariate(0.7))]
        for _ in range(rng.randrange(40)):
            next_word = (3 * words[-1] + words[-2]) % 17 + int(rng.paretovariate(1.1))
            words.append(next_word)
        texts.append(" ".join(f"W{word}" for word in words[1:]))
    return texts


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(hash_arrays, "MAX_FILES", 2)
    training = generate_markov_texts(0, 400)
    held_out = generate_markov_texts(1, 30)
    model = LanguageModel.train(
        create_numbered_documents_df(spark, training), order, shard_text_bytes=7000
    )
    reference = ReferenceModel(training, order)
    texts = [*training[:30], *held_out, "never seen", ""]
    scores = collect_column_by_id(
        model.score(create_numbered_documents_df(spark, texts)), "score"
    )
    assert scores == pytest.approx([reference.score(text) for text in texts], rel=1e-9)
    assert order == 1 or reference.discounts[order][1:] != DEFAULT_DISCOUNTS


def test_reference_model_is_normalised_and_improves_with_order():
    training = generate_markov_texts(0, 400)
    held_out = generate_markov_texts(1, 30)
    reference = ReferenceModel(training, 3)
    for context in [
        (START,),
        (START, "w1"),
        ("w1", "w4"),
        ("new", "w4"),
        ("new", "new"),
    ]:
        assert sum(
            reference.probability(context, w) for w in [*reference.words, "new"]
        ) == pytest.approx(1)
    total_scores = [
        sum(map(ReferenceModel(training, order).score, held_out)) for order in (1, 2, 3)
    ]
    assert total_scores == sorted(total_scores)


def test_scores_edge_case_rows(odd_docs):
    reference = ReferenceModel([text for _, text, _ in EDGE_CASE_ROWS], 3)
    model = LanguageModel.train(odd_docs)
    total = sum(reference.words.values())
    assert (model.train_tokens, model.vocabulary_size) == (total, len(reference.words))
    rows = model.score(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        counts = [reference.words[token] for token in reference.tokens(row.text)[1:]]
        laplace_score = sum(
            math.log10((count + 1) / (total + len(reference.words) + 1))
            for count in counts
        )
        assert row.n_tokens == row.n_known == len(counts)
        assert (row.score, row.unigram_score) == pytest.approx(
            (reference.score(row.text), laplace_score)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_handles_empty_shards_and_files(spark, monkeypatch):
    monkeypatch.setattr(hash_arrays, "MAX_FILES", 5)
    training = ["a b c a b d " * 10]
    texts = ["a b d", " ".join(generate_markov_texts(0, 20))]
    model = LanguageModel.train(
        create_numbered_documents_df(spark, training), 2, shard_text_bytes=3
    )
    scores = collect_column_by_id(
        model.score(create_numbered_documents_df(spark, texts)), "score"
    )
    assert scores == pytest.approx(list(map(ReferenceModel(training, 2).score, texts)))


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, no_docs):
    model = LanguageModel.train(no_docs)
    assert model.score(no_docs).count() == 0
    row = model.score(create_numbered_documents_df(spark, ["a b"])).first()
    assert (row.n_tokens, row.n_known, row.score, row.unigram_score) == (3, 0, 0, 0)


def test_saved_model_loads_from_non_local_storage(spark, mounted):
    training = generate_markov_texts(0, 50)
    docs_df = create_numbered_documents_df(spark, training)
    path = f"{mounted}/model"
    LanguageModel.train(docs_df, 2, path)
    scores = collect_column_by_id(
        LanguageModel.load(spark, path).score(docs_df), "score"
    )
    assert scores == pytest.approx(
        list(map(ReferenceModel(training, 2).score, training))
    )
    with pytest.raises(FileExistsError):
        LanguageModel.train(docs_df, 2, path)
