"""Tests for span hashing and for single-hop and multi-hop shuffles by hash."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entrepot.llm.corpus import BATCH_BYTES, iter_text_chunks, select_texts
from entrepot.llm.exchange import RUNS_SCHEMA, Exchange, Run, get_shard_ids
from entrepot.llm.hash_table import HashTable
from entrepot.llm.spans import mix64, split_words
from tests.llm.corpora import words_of

TEXTS = st.lists(st.text("ab\x00é😀 \n\r", max_size=40), min_size=1, max_size=8)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings(np.arange(len(words.starts))) == expected
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 100))
def test_chunking_does_not_split_texts(texts, size):
    assert [
        text
        for chunk in iter_text_chunks(pa.array(texts), size)
        for text in chunk.to_pylist()
    ] == texts


def test_hash_table_stores_entries_up_to_capacity():
    hashes = mix64(np.arange(3000, dtype=np.uint64))
    table = HashTable.empty(1024, np.int32)
    table.put(hashes[:700], np.arange(700))
    table.put(hashes[700:2000], np.arange(700, 2000))
    assert table.is_full()
    assert table.get(hashes).tolist() == [*range(1024), *[-1] * 1976]


@pytest.mark.parametrize("shards, hops", [(1, 1), (3, 1), (4, 2), (9, 2), (10, 3)])
def test_hop_count_is_logarithmic_in_shard_count(shards, hops):
    assert Exchange(shards, 1, np.float64, lambda run: run, fan_out=3).hops == hops


@pytest.mark.parametrize("count", [2, 3, 4])
def test_run_parts_colocate_equal_hashes_and_balance_shards(count):
    values = np.arange(24_000, dtype=np.uint64)
    run = Run(mix64(values // np.uint64(2)), values[:, None])
    parts = [run.part(index, count) for index in range(count)]
    assert (
        sorted(value for part in parts for value in part.values[:, 0])
        == values.tolist()
    )
    for part in parts:
        assert set(Counter(part.hashes.tolist()).values()) == {2}
        shard_sizes = np.bincount(get_shard_ids(part.hashes, 4), minlength=4)
        assert shard_sizes == pytest.approx(len(values) / count / 4, rel=0.2)


@pytest.mark.parametrize("fan_out", [3, 100])
def test_equal_hashes_are_aggregated_in_their_shard(spark, fan_out):
    def sum_by_hash(run):
        hashes, group_ids = np.unique(run.hashes, return_inverse=True)
        return Run(hashes, np.bincount(group_ids, run.values[:, 0])[:, None])

    def send_batches(batches):
        for batch in batches:
            keys = np.maximum(batch["id"].to_numpy() % 900, 300).astype(np.uint64)
            yield exchange.send(Run(mix64(keys), np.ones((len(keys), 1))))

    def to_record_batch(shard, run):
        columns = [
            np.full(len(run.hashes), shard),
            run.hashes.view(np.int64),
            run.values[:, 0],
        ]
        return pa.record_batch(columns, ["shard", "hash", "total"])

    exchange = Exchange(11, 1, np.float64, sum_by_hash, fan_out)
    runs_df = spark.range(9000, numPartitions=5).mapInArrow(send_batches, RUNS_SCHEMA)
    rows = exchange.gather(
        runs_df, to_record_batch, "shard long, hash long, total double"
    ).collect()
    assert Counter(row.total for row in rows) == {3010: 1, 10: 599}
    assert all(row.shard == (row.hash % 2**64) * 11 >> 64 for row in rows)


def test_arrow_text_batches_are_bounded_in_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    docs_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    batch_sizes = (
        select_texts(docs_df).mapInArrow(get_batch_sizes, "size long").collect()
    )
    assert BATCH_BYTES / 2 < max(batch_sizes).size < BATCH_BYTES * 1.1
