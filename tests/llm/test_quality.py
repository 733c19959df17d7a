"""Test text measures against a Python reference, and quality rule ordering and filtering."""

import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from entrepot.llm.quality import (
    QUALITY_RULES,
    QualityRule,
    filter_quality,
    evaluate_quality,
    plan_cascade,
)
from entrepot.llm.text_measures import MEASURES, Measures
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    create_numbered_documents_df,
    generate_text,
    words_of,
)

# Synthetic low-quality texts, each designed to violate exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 19),
    "repeated_passages": " ".join(generate_text(0, 30).split() * 2),
    "repeated_lines": "".join(
        f"subscribe to our letter\n{w}\n" for w in generate_text(0, 20).split()
    ),
    "symbols": generate_text(0, 60).replace(" ", "# "),
    "short_words": " ".join(random.Random(0).choices("abcdefghijklm", k=60)),
    "long_words": generate_text(0, 300).replace(" ", ""),
    "few_letters": " ".join(str(7919 * n) for n in range(1, 60)),
    "capitals": generate_text(0, 60).upper(),
}


def plain_measures(text: str) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_lines": len(lines),
        "line_bytes": len("".join(lines).encode()),
        "n_dup_lines": len(lines) - len(set(lines)),
        "dup_line_bytes": len("".join(lines).encode())
        - len("".join(set(lines)).encode()),
        "n_repeat_words": len(repeated_positions),
    }


def test_measures_match_reference():
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "a\n",
        "É#",
        "\n",
        " \r\n",
        "😀 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    for batch in (texts, [text or "" for _, text, _ in EDGE_CASE_ROWS], [""]):
        measures, expected = Measures(pa.array(batch)), list(map(plain_measures, batch))
        for name in MEASURES:
            assert measures[name].tolist() == [row[name] for row in expected], name


def test_each_rule_rejects_its_low_quality_text_and_keeps_prose(spark):
    evaluated_df = evaluate_quality(
        create_numbered_documents_df(
            spark,
            [*LOW_QUALITY_TEXTS.values(), generate_text(1, 20), generate_text(2, 5000)],
        )
    )
    rows = sorted(evaluated_df.select("doc_id", "rejected_by", "kept").collect())
    assert [row.rejected_by for row in rows] == [
        *(rule.name for rule in QUALITY_RULES),
        None,
        None,
    ]
    assert all(row.kept == (row.rejected_by is None) for row in rows)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_rule(name, cpu_seconds, min_words):
        def rejects(measures):
            deadline = time.process_time() + cpu_seconds
            while time.process_time() < deadline:
                pass
            return measures["n_words"] < min_words

        return QualityRule(name, rejects)

    rules = [make_rule("idle", 0, 0), make_rule("dear", 0.4, 90)]
    rules += [make_rule("weak", 0.01, 10), make_rule("best", 0.01, 50)]
    docs_df = create_numbered_documents_df(
        spark, [generate_text(0, n_words) for n_words in range(100)]
    )
    estimates = plan_cascade(docs_df, rules, report=["n_words"])
    actual = [(estimate.rule.name, estimate.selectivity) for estimate in estimates]
    assert actual == [("best", 0.5), ("weak", 0.1), ("dear", 0.9), ("idle", 0.0)]


def test_later_rules_skip_rejected_documents(spark):
    def reject_all_if_any_too_short(measures):
        return np.full(len(measures["n_words"]), (measures["n_words"] < 20).any())

    rules = [QUALITY_RULES[0], QualityRule("witness", reject_all_if_any_too_short)]
    docs_df = create_numbered_documents_df(
        spark, [generate_text(0, n_words) for n_words in (5, 30, 6, 40)]
    ).coalesce(1)
    kept_flags = collect_column_by_id(
        evaluate_quality(docs_df, rules, sample_rows=0), "kept"
    )
    assert kept_flags == [False, True, False, True]


def test_filter_preserves_valid_edge_case_rows(odd_docs, no_docs):
    rows = odd_docs.collect()
    assert filter_quality(odd_docs).collect() == [*rows[:6], rows[13]]
    assert filter_quality(no_docs).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Deliberately malformed: "a", an invalid UTF-8 byte, and " b".
    docs_df = spark.range(1).selectExpr("CAST(X'61FF2062' AS STRING) AS text")
    row = (
        evaluate_quality(docs_df, report=["n_words", "word_chars", "n_letters"])
        .drop("text")
        .first()
    )
    assert row[:3] == (2, 3, 2)
