"""Test the built-in reports and the pipeline on a stored corpus and on edge-case rows."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from entrepot.llm import queries
from entrepot.llm.corpus import read_table
from entrepot.sources.metadata import create_metadata_df
from entrepot.storage.workspace import materialize_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_jaccard_join import reference_classes
from tests.llm.test_kneser_ney import ReferenceModel
from tests.llm.test_packing import assert_contiguous_offsets
from tests.llm.test_pii import plain_spans
from tests.llm.test_token_counts import library
from tests.llm.test_warc import EDGE_CASE_PAGES, PAGE_SCHEMA
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def odd_dir(spark, odd_docs, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    odd_docs.select(odd_docs.columns[:5]).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_metadata_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).write.parquet(
        str(corpus_dir / "pages.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "report, sql",
    [
        (queries.archived_pages, queries.REVISITS_SQL),
        (queries.quality_verdicts, queries.TEXT_MEASURES_SQL),
        (queries.source_mix, queries.SOURCE_SIZES_SQL),
    ],
    ids=["revisits", "measures", "sizes"],
)
def test_report_matches_reference_sql(spark, request, report, sql, data):
    data_dir = request.getfixturevalue(data)
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    actual_df = report(spark, data_dir).select([name for name, _ in expected_dtypes])
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df, expected_rows)


def test_held_out_documents_are_scored_but_excluded_from_training(
    spark, small_dir, texts
):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {sum(reference.words.values())}
    for row in rows:
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]))
        assert row.n_known == sum(
            token in reference.words for token in reference.tokens(texts[row.doc_id])
        )


def test_pii_report_hashes_spans_ordered_by_kind_and_start(spark, small_dir, texts):
    for row in queries.document_pii(spark, small_dir).collect():
        spans = plain_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)


def test_packing_uses_minimum_number_of_sequences(spark, small_dir, texts):
    rows = queries.packed_sequences(spark, small_dir).collect()
    token_ids = {
        doc_id: [*library(queries.PACKING_VOCABULARY)(text), 1]
        for doc_id, text in texts.items()
    }
    for row in rows:
        chunk = np.array(token_ids[row.doc_id][row.start : row.start + 4096], "<u4")
        assert (row.length, row.ids_crc32) == (len(chunk), zlib.crc32(chunk))
    assert_contiguous_offsets(rows, 4096)
    assert len({row.sequence_id for row in rows}) == -(
        -sum(map(len, token_ids.values())) // 4096
    )


def test_token_counts_match_reference_tokenizer(spark, small_dir, texts):
    counts = {
        doc_id: len(library(queries.COUNTING_VOCABULARY)(text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.document_token_counts(spark, small_dir), expected)


def test_detects_licences_without_false_positives(spark, small_dir, texts):
    rows = queries.document_licences(spark, small_dir).collect()
    licensed_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "icense" in text or "reserved" in text
    }
    assert {row.doc_id for row in rows if row.licences} == licensed_ids != set()


def test_near_duplicate_classes_match_brute_force(spark, small_dir, texts):
    actual = Counter(
        map(tuple, queries.near_duplicate_classes(spark, small_dir).collect())
    )
    assert actual == reference_classes(list(texts.items()))


def test_each_stage_processes_previous_stage_output(spark):
    # The email address is synthetic.
    pii_text = f"{generate_text(7, 40)} jo [at] example [dot] com"
    stage_dfs = [
        with_clashing_columns(
            create_documents_df(spark, [*EDGE_CASE_ROWS, (20, pii_text, "forum")])
        )
    ]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialize_to_parquet(stage(spark, stage_dfs[-1], "unused")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduplicated, masked, mixed, packed = (
        df.collect() for df in stage_dfs
    )
    assert Counter(row.doc_id for row in filtered) == {
        1: 3,
        2: 1,
        None: 2,
        -(2**63): 1,
        20: 1,
    }
    assert Counter(row.doc_id for row in deduplicated) == {
        1: 2,
        None: 1,
        -(2**63): 1,
        20: 1,
    }
    (masked_row,) = set(masked) - set(deduplicated)
    assert (masked_row.text, masked_row.n_chars) == (
        f"{generate_text(7, 40)} [EMAIL]",
        len(masked_row.text),
    )
    assert set(mixed) <= set(masked) and mixed.count(masked_row) == 3
    first_chunk_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_chunk_counts == Counter(row.doc_id for row in mixed)
    assert_contiguous_offsets(packed, 4096)


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
