"""Test CSV parsing for files read whole or split across tasks."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from entrepot.functions.fields import unquote
from entrepot.operators.profiling import count_skipped_records
from entrepot.sources.pieces import CHUNK_BYTES, read_chunks
from entrepot.sources.records import FILE_HEAD_BYTES, read_first_records, read_records
from entrepot.sources.tables import read_table
from tests.support import assert_same_rows

PARAMETRIZE_SPLIT_SIZES = pytest.mark.parametrize(
    "limit", [CHUNK_BYTES, 20], ids=["whole", "split"]
)


def as_csv(records) -> str:
    csv.writer(buffer := io.StringIO(), lineterminator="\n").writerows(records)
    return buffer.getvalue()


def group_by_file(records) -> dict[str, list[list[str]]]:
    records_by_file = {}
    unquoted = records.orderBy("position").select(
        "file_path", F.transform("fields", unquote)
    )
    for name, values in unquoted.collect():
        records_by_file.setdefault(name, []).append(values)
    return records_by_file


@PARAMETRIZE_SPLIT_SIZES
def test_reads_all_records_in_order(spark, release_folder, settings, limit):
    settings("spark.sql.files.maxPartitionBytes", "700")
    rng = random.Random(0)
    notes = [
        "plain",
        'say "hi"',
        "two\nlines",
        'many\n\n"quoted"\nid,note\nlines' * 20,
        "",
    ]
    expected = {
        "plain.csv": [[str(n), 'a, "b"'] for n in range(200)],
        "repeats.csv": [
            ["id", "note"] if n % 50 == 0 else [str(n), "x"] for n in range(200)
        ],
        "breaks.csv": [
            [str(n), rng.choice(notes), rng.choice(notes)] for n in range(40)
        ],
    }
    contents = {
        name: as_csv([["id", "note"], *rows]) for name, rows in expected.items()
    }
    files = release_folder(
        {**contents, "empty.csv": "", "header.csv": "id\n"}
    ).csv_files()
    assert group_by_file(read_records(spark, files, limit)) == expected
    first_records = read_first_records(spark, files, 3, short_file_bytes=limit)
    assert group_by_file(first_records) == {
        name: rows[:3] for name, rows in expected.items()
    }


@PARAMETRIZE_SPLIT_SIZES
def test_unmatched_quote_does_not_affect_subsequent_records(
    spark, release_folder, limit
):
    files = release_folder({"a.csv": 'id,note\n1,49" wide\n2,b\n3,c\n'}).csv_files()
    expected = {"a.csv": [["1", '49" wide'], ["2", "b"], ["3", "c"]]}
    assert group_by_file(read_records(spark, files, limit)) == expected


def test_read_first_records_continues_past_file_head(spark, release_folder):
    short_records = f"{'x' * 99}\n" * (FILE_HEAD_BYTES[0] // 50)
    files = release_folder(
        {"a.csv": f"id,note\n1,a\n{short_records}2,b\n3,c\n"}
    ).csv_files()
    first_records = read_first_records(
        spark, files, 2, only_complete=True, short_file_bytes=0
    )
    assert group_by_file(first_records) == {"a.csv": [["1", "a"], ["2", "b"]]}


def test_read_first_records_avoids_scanning_large_file(spark, release_folder):
    files = release_folder(
        {"a b%.csv": "id\n" + "1\n" * FILE_HEAD_BYTES[0]}
    ).csv_files()
    first_records = read_first_records(spark, files, 5, short_file_bytes=0)
    assert first_records.count() == 5
    assert first_records.inputFiles() == []


@pytest.mark.parametrize("limit", [CHUNK_BYTES, 1000], ids=["whole", "split"])
def test_reads_unescaped_quotes_carriage_returns_and_long_multiline_fields(
    spark, release_folder, limit
):
    plain_rows = [[str(n), "plain"] for n in range(1000)]
    expected = {
        "returns.csv": [["1", "one\r\ntwo\rthree"], *plain_rows],
        "lines.csv": [["1", "line\n" * 10_001], *plain_rows],
    }
    contents = {
        name: as_csv([["id", "note"], *rows]) for name, rows in expected.items()
    }
    expected["inches.csv"] = [["A", 'pipe 2" wide'], *plain_rows, ["C", 'pipe 3" wide']]
    contents["inches.csv"] = "\n".join(
        map(",".join, [["id", "note"], *expected["inches.csv"]])
    )
    assert (
        group_by_file(read_records(spark, release_folder(contents).csv_files(), limit))
        == expected
    )


def test_random_quoting_parses_identically_across_chunk_sizes(spark, release_folder):
    rng = random.Random(1)
    tokens = [*'""",,,\n\n\raé', "\r\n", '""', ',"', '",', '"\n', "plain\n"]
    contents = {
        f"{n}.csv": "".join(rng.choices(tokens, k=rng.randrange(60))) for n in range(30)
    }
    contents["long.csv"] = "".join(rng.choices(tokens, k=FILE_HEAD_BYTES[0]))
    files = release_folder(contents).csv_files()
    expected = group_by_file(read_records(spark, files))
    for chunk_bytes in (5, 31):
        assert group_by_file(read_records(spark, files, chunk_bytes)) == expected
    first_records = group_by_file(
        read_first_records(spark, files, 900, short_file_bytes=0)
    )
    assert first_records == {name: records[:900] for name, records in expected.items()}


def test_file_of_multiline_records_is_split_into_small_chunks(spark, release_folder):
    text = (
        as_csv([["id", "note"], *([str(n), "a\nb\nc"] for n in range(500))])
        + '1,"stray\n2,b\n'
    )
    chunks = (
        read_chunks(spark, release_folder({"a.csv": text}).files, 200)
        .sort("block")
        .collect()
    )
    assert "".join(chunk.text for chunk in chunks) == text
    assert max(len(chunk.text) for chunk in chunks) < 230


@PARAMETRIZE_SPLIT_SIZES
def test_header_ends_at_first_newline_despite_open_quote(spark, release_folder, limit):
    files = release_folder(
        {"a.csv": 'a long first name,"b\n1,2"\n3,"x\ny"\n'}
    ).csv_files()
    assert group_by_file(read_records(spark, files, limit)) == {
        "a.csv": [["1", '2"'], ["3", "x\ny"]]
    }


def test_long_header_is_not_truncated(release_folder):
    long_name = "x" * (2 << 20)
    (file,) = release_folder({"a.csv": f"{long_name},b\n1,2\n"}).csv_files()
    assert file.columns == (long_name, "b")


def test_skipped_records_are_counted_and_reported(
    spark, release_folder, settings, caplog
):
    settings("spark.sql.files.maxPartitionBytes", str(CHUNK_BYTES // 4))
    valid_count = CHUNK_BYTES // 1000
    contents = {
        "large.csv": "a,b\n" + f"{'x' * 1000},\n\n" * valid_count + "short\n1,2\n",
        "small.csv": 'a,b\n"1,\n",2\n  \n1,2,3\n1\n1,2,\n',
        "empty.csv": "",
    }
    folder = release_folder(contents)
    assert_same_rows(
        count_skipped_records(spark, folder.csv_files()),
        [
            ("large.csv", valid_count + 2, valid_count + 1, 1, 0, valid_count + 1),
            ("small.csv", 4, 1, 1, 2, 2),
            ("empty.csv", 0, 0, 0, 0, None),
        ],
    )
    assert read_table(spark, f"{folder.path}/small.csv").count() == 1
    assert "Skipped 3 records of small.csv" in caplog.text
