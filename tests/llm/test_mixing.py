"""Tests for source mix planning and sampling against hand-computed targets."""

import math
from collections import Counter
from dataclasses import replace

import pytest

from entrepot.llm.mixing import SourceMix, weights_by_name, round_robin_weights
from tests.llm.corpora import create_documents_df, words_of

MIX = SourceMix(round_robin_weights([5, 2, 1]))


def create_corpus(spark, **doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return create_documents_df(
        spark, [(n, "word", source) for n, source in enumerate(sources)]
    )


def get_targets_by_source(plan_df) -> dict:
    return dict(plan_df.select("source", "target").distinct().collect())


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    # Of 80 words, "a" would get 50 but is capped at 6. "b" would then get 49.3 but is capped at 30.
    plan_df = MIX.plan(create_corpus(spark, a=2, b=10, c=68))
    assert get_targets_by_source(plan_df) == pytest.approx({"a": 6, "b": 30, "c": 44})
    assert {row.copies for row in plan_df.where("source != 'c'").collect()} == {3}


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "é", "\uffff", "😀", None]
    docs_df = create_documents_df(
        spark, [(n, "one two three", name) for n, name in enumerate(names)]
    )
    expected = dict(zip(names, [5, 2, 1, 5, 2, 1, 5], strict=True))
    assert get_targets_by_source(MIX.plan(docs_df)) == pytest.approx(expected)


def test_mix_meets_targets_regardless_of_partitioning(spark):
    docs_df = create_corpus(spark, a=2000, b=3000, c=3000)
    row_counts = Counter(MIX.apply(docs_df).collect())
    source_counts = Counter(row.source for row in row_counts.elements())
    assert source_counts == pytest.approx({"a": 5000, "b": 2000, "c": 1000}, abs=80)
    assert {copies for row, copies in row_counts.items() if row.source == "a"} == {2, 3}
    assert Counter(MIX.apply(docs_df.repartition(7)).collect()) == row_counts
    assert Counter(replace(MIX, seeds=[99]).apply(docs_df).collect()) != row_counts


def test_small_skewed_sources_use_seed_with_lowest_error(spark):
    docs_df = create_documents_df(
        spark, [(n, "word " * (1 + n % 7) ** 3, "abc"[n % 3]) for n in range(90)]
    )

    def get_errors(*seeds):
        by_source = replace(MIX, seeds=seeds).plan(docs_df).toPandas().groupby("source")
        return [
            abs(rows["size"] @ rows.copies - rows.target.iloc[0])
            for _, rows in by_source
        ]

    assert get_errors(0, 1, 2) == list(
        map(min, get_errors(0), get_errors(1), get_errors(2))
    )


def test_named_weights_with_size_column_or_unreachable_budget(spark):
    docs_df = create_corpus(spark, a=4, b=4, c=4)
    weighting = weights_by_name({"a": 3, "b": 1})
    assert get_targets_by_source(SourceMix(weighting, "n_chars", 20).plan(docs_df)) == {
        "a": 15,
        "b": 5,
        "c": 0,
    }
    assert get_targets_by_source(SourceMix(weighting, budget=1000).plan(docs_df)) == {
        "a": 12,
        "b": 12,
        "c": 0,
    }


def test_edge_case_rows_are_emitted_as_planned_without_python_udf(odd_docs, no_docs):
    plan_rows = MIX.plan(odd_docs).collect()
    mixed_df = MIX.apply(odd_docs)
    for row in plan_rows:
        rate = row.target / row.source_size if row.source_size else 0
        assert row.size == len(words_of(row.text))
        assert math.floor(rate) <= row.copies <= min(3, math.ceil(rate))
    assert mixed_df.columns == odd_docs.columns
    row_counts = Counter(row[:5] for row in mixed_df.collect())
    assert row_counts == Counter(
        row[:5] for row in plan_rows for _ in range(row.copies)
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    assert MIX.apply(no_docs).collect() == []
