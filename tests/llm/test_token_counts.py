"""Test per-pretoken encoding against full-text encoding by the reference tokenizers."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from entrepot.llm.pretokens import Encoder, resolve_vocabulary_path
from entrepot.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *" \n\t\r\v\f\x00\x1c\x85\u00a0\u2003\u3000\u0301\u0338'.<Σİ²日😀",
    *[
        "  ",
        "'s",
        "'ll",
        "s",
        "the",
        "The",
        "é",
        "42",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ],
]
TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@cache
def library(vocabulary_name: str):
    if vocabulary_name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=resolve_vocabulary_path(vocabulary_name)
        ).encode
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary_name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(vocabulary_name: str) -> Encoder:
    path = Path(resolve_vocabulary_path(vocabulary_name))
    return Encoder(path.suffix, path.read_bytes(), cache_pieces=64)


def assert_matches_reference_tokenizer(vocabulary_name: str, texts: list[str]) -> None:
    token_ids, offsets = encoder(vocabulary_name).ids(pa.array(texts))
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        *map(library(vocabulary_name), texts)
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT, min_size=1, max_size=5))
def test_pretoken_encoding_matches_full_text_encoding(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", VOCABULARIES[:2])
def test_all_fragment_triples_match_reference_tokenizer(name):
    texts = [a + b + c for a in FRAGMENTS for b in FRAGMENTS for c in FRAGMENTS]
    assert_matches_reference_tokenizer(name, [*texts, "a <|endof", "text|> b"])


def test_byte_level_split_returns_pretokens():
    pretokens = encoder(VOCABULARIES[0]).split(pa.array(["It's 42,  né?\n\nYes"]))
    expected = ["It", "'s", " 42", ",", " ", " né", "?", "\n", "\n", "Yes"]
    assert pretokens.strings(np.arange(len(pretokens.starts))) == expected


def test_word_level_split_normalizes_variants_to_same_pretoken():
    pretokens = encoder(VOCABULARIES[1]).split(pa.array(["Word, word. WORD!! word's"]))
    expected = ["word", ",", "word", ".", "word", "!!", "word", "'s"]
    assert pretokens.strings(np.arange(len(pretokens.starts))) == expected


def test_lowercasing_skips_special_tokens_and_capitals_with_combining_marks():
    fragments = [*"JIsS1'!= \u030c\u0307\u0338", "RE", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [
        a + b + c + d
        for a in fragments
        for b in fragments
        for c in fragments
        for d in fragments
    ]
    assert_matches_reference_tokenizer(VOCABULARIES[1], texts)


@pytest.mark.parametrize("entries", [1, 4096])
def test_token_counts_are_independent_of_broadcast_table_size(odd_docs, entries):
    counts_df = count_tokens(
        odd_docs, resolve_vocabulary_path(VOCABULARIES[0]), entries
    )
    expected = [
        len(library(VOCABULARIES[0])(text or "")) for _, text, _ in EDGE_CASE_ROWS
    ]
    assert [row.n_tokens for row in counts_df.collect()] == expected
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_count_tokens_handles_empty_input(no_docs):
    assert (
        count_tokens(no_docs, resolve_vocabulary_path(VOCABULARIES[0])).collect() == []
    )
