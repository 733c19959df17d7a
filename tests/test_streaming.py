"""Tests for streaming queries across multiple micro-batches, restarts and batch replay."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from entrepot.operators.quality import compute_match_coverage
from entrepot.plans.folder_load import FolderLoad
from entrepot.queries import exports, streams
from entrepot.streaming.folder import ingest_folder
from tests import datasets
from tests.folders import LOOKUP_FILES, RELEASE_FILES, write_files
from tests.support import assert_matches_sql, assert_same_rows


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing that batch."""
    last_commit = max(
        (output_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    for path in last_commit.parent.glob("*"):
        if path.name.lstrip(".").partition(".")[0] == last_commit.name:
            path.unlink()


def run_with_restarts(spark, query, base_dir: Path, tables: dict[str, list[tuple]]):
    """Run the query over three input batches, restarting between them and replaying the second."""
    data_dir = base_dir / "data"
    output_dir = base_dir / "out"
    data_dir.mkdir()
    datasets.write_table(data_dir, "country_codes", datasets.COUNTRIES)
    datasets.write_table(data_dir, "product_codes", datasets.PRODUCTS)
    for part in range(3):
        for name, rows in tables.items():
            batch_rows = rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3]
            datasets.write_table(data_dir, name, batch_rows, part=f"part-{part}")
        result = query(spark, str(data_dir), str(output_dir))
        if part == 1:
            delete_last_commit(output_dir)
    return result, str(data_dir)


def shuffled(rows: list[tuple]) -> list[tuple]:
    return random.Random(3).sample(rows, len(rows))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (streams.stream_enrich_revisions, streams.ENRICHED_REVISIONS_SQL),
        (streams.stream_current_figures, streams.CURRENT_FIGURES_SQL),
        (streams.stream_daily_revisions, streams.DAILY_REVISIONS_SQL),
        (streams.stream_yearly_metrics, streams.YEARLY_METRICS_SQL),
        (streams.stream_top_products, streams.YEARLY_TOP_PRODUCTS_SQL),
    ],
    ids=["enriched", "current", "daily", "metrics", "products"],
)
def test_stream_matches_batch_sql_after_restarts(spark, tmp_path, query, statement):
    tables = {
        "trade_flows": shuffled(datasets.make_edge_case_flows()),
        "flow_revisions": shuffled(datasets.make_edge_case_revisions()),
    }
    result, data_dir = run_with_restarts(spark, query, tmp_path, tables)
    assert_matches_sql(result, statement, data_dir)


def test_products_are_counted_while_lookup_is_empty(spark, tmp_path):
    for part, products in enumerate(([], datasets.PRODUCTS)):
        datasets.write_table(tmp_path, "product_codes", products)
        datasets.write_table(
            tmp_path, "trade_flows", datasets.make_edge_case_flows(), f"part-{part}"
        )
        result = streams.stream_top_products(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_matches_sql(result, streams.YEARLY_TOP_PRODUCTS_SQL, str(tmp_path))


def test_stream_sample_keeps_up_to_five_input_rows_per_stratum(spark, tmp_path):
    tables = {"trade_flows": shuffled(datasets.make_edge_case_flows())}
    sample, data_dir = run_with_restarts(
        spark, streams.stream_stratum_sample, tmp_path, tables
    )
    flows = exports.fill_measures(spark, data_dir).collect()
    assert Counter(sample.drop("slot", "stratum_rows").collect()) <= Counter(flows)
    sizes = Counter(flow[:3] for flow in flows)
    slots = [
        (*key, slot + 1, size)
        for key, size in sizes.items()
        for slot in range(min(size, 5))
    ]
    assert_same_rows(sample.drop("k", "v", "q"), slots)


def test_stream_sample_is_uniform_across_batches(spark, tmp_path):
    rows = [
        (2020, 1, j, part, 1.0, 1.0)
        for part in "abc"
        for j in range(600)
        for _ in range(10)
    ]
    tables = {"trade_flows": rows}
    sample, _ = run_with_restarts(
        spark, streams.stream_stratum_sample, tmp_path, tables
    )
    counts_by_batch = dict(sample.groupBy("k").count().collect())
    assert counts_by_batch == pytest.approx(dict.fromkeys("abc", 1000), rel=0.1)


def test_incoming_files_are_processed_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in [new]"
    output_dir = tmp_path / "out"

    def write_and_ingest(files) -> FolderLoad:
        load = FolderLoad(spark, write_files(input_dir, files), str(output_dir))
        ingest_folder(load, max_batch_bytes=100).awaitTermination()
        return load

    assert write_and_ingest(LOOKUP_FILES).rows().isEmpty()
    write_and_ingest({"TRADE_HS 100% é.csv": "t,i,j,k,v,q\n2019,1,2,100199,2,1\n"})
    delete_last_commit(output_dir)
    write_and_ingest(
        {
            **RELEASE_FILES,
            "year=2020/TRADE_HS_old.csv": RELEASE_FILES["TRADE_HS_2020.csv"],
        }
    )
    load = write_and_ingest({"TRADE_HS_empty.csv": ""})

    assert_same_rows(
        load.ledger().filter("status = 'failed'").select("file_path", "finding"),
        [("TRADE_HS_2022.csv", "bad_records"), ("TRADE_HS_empty.csv", "bad_header")],
    )
    assert_same_rows(
        compute_match_coverage(load.rows()),
        [
            ("TRADE_HS 100% é.csv", 2019, 1, 1, 2.0, 0),
            ("TRADE_HS_2020.csv", 2020, 1, 2, 10.5, 0),
            ("TRADE_HS_2020.csv", 2020, 2, 1, 20.0, 0),
            ("TRADE_HS_2020.csv", 2020, 9, 1, 7.0, 1),
            ("TRADE_HS_2021.csv", 2021, 3, 1, 9.5, 1),
            ("TRADE_HS_2021.csv", 2021, 4, 1, 1.0, 1),
        ],
    )


def test_running_stream_ingests_file_moved_into_input_dir(spark, tmp_path):
    load = FolderLoad(
        spark, write_files(tmp_path / "in", LOOKUP_FILES), str(tmp_path / "out")
    )
    write_files(tmp_path / "upload", RELEASE_FILES)
    stream = ingest_folder(load, interval="200 milliseconds")
    try:
        (tmp_path / "upload" / "TRADE_HS_2020.csv").rename(
            tmp_path / "in" / "TRADE_HS_2020.csv"
        )
        # The first call may return after a trigger that listed the folder just before the move.
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert load.rows().count() == 4


def test_folder_stream_handles_special_characters_in_file_names(spark, tmp_path):
    names = ["_TRADE_HS.csv", "TRADE_HS_10:30.csv", "TRADE_HS.csv"]
    files = {**LOOKUP_FILES, **dict.fromkeys(names, RELEASE_FILES["TRADE_HS_2020.csv"])}
    load = FolderLoad(spark, write_files(tmp_path / "in", files), str(tmp_path / "out"))
    ingest_folder(load).awaitTermination()
    assert dict(load.rows().groupBy("file_path").count().collect()) == dict.fromkeys(
        names, 4
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (streams.stream_current_figures, "flow_revisions"),
        (streams.stream_stratum_sample, "trade_flows"),
    ],
    ids=["current", "sample"],
)
def test_small_batch_has_low_write_amplification(
    spark, medium_dir, tmp_path, query, name
):
    table = pq.read_table(f"{medium_dir}/{name}.parquet")
    source_dir = tmp_path / f"{name}.parquet"
    source_dir.mkdir()

    def ingest_and_count_output(part: str, batch) -> int:
        pq.write_table(batch, source_dir / f"{part}.parquet")
        query(spark, str(tmp_path), str(tmp_path / "out"))
        return sum(
            pq.read_metadata(f).num_rows for f in (tmp_path / "out").rglob("*.parquet")
        )

    initial_count = ingest_and_count_output("large", table[1:])
    assert (
        0
        < ingest_and_count_output("small", table[:1]) - initial_count
        < initial_count / 20
    )
