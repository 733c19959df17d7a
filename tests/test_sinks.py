"""Write/read round-trip tests for each output format."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.feather
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from entrepot.sinks.feather import write_feather
from entrepot.sinks.formats import WRITERS, output_base, write_table
from entrepot.sources.metadata import create_metadata_df
from entrepot.sources.outputs import read_csv
from entrepot.sources.tables import read_table
from entrepot.storage.files import SharedPath
from tests.support import assert_same_rows

# Synthetic edge-case strings that CSV writers and readers tend to corrupt.
TEXTS = ["007", " pad ", " ", "NA", "a,b", '"', '""', 'a\\"b\\', "#é\t", None]
TEXTS += ["a\nb", "a\rb", "a\r\nb"]


def test_output_base_strips_file_extension():
    assert (
        output_base("out.v1/trade.xlsx")
        == output_base("out.v1/trade/")
        == "out.v1/trade"
    )


def test_unknown_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown format"):
        write_table(spark.range(1), str(tmp_path / "out"), "xlsx")


@pytest.mark.parametrize("file_format", WRITERS)
def test_existing_output_is_overwritten(spark, tmp_path, file_format):
    output = str(tmp_path / "my [1] out.anything")
    write_table(spark.range(100, numPartitions=5), output, file_format)
    path = write_table(spark.range(3, numPartitions=1), output, file_format)
    assert path == str(tmp_path / f"my [1] out.{file_format}")
    assert_same_rows(read_table(spark, path), [(0,), (1,), (2,)])


@pytest.mark.parametrize("file_format", WRITERS)
def test_empty_output_preserves_columns(spark, tmp_path, file_format):
    empty_df = create_metadata_df(spark, [], "a long, b string")
    table = read_table(spark, write_table(empty_df, str(tmp_path / "out"), file_format))
    assert (table.columns, table.count()) == (["a", "b"], 0)


def test_csv_round_trips_through_spark_and_python_readers(spark, tmp_path):
    df = create_metadata_df(
        spark, [(text, 12345678.5) for text in TEXTS], "text string, v double"
    )
    path = write_table(df, str(tmp_path / "out"), "csv")
    assert_same_rows(read_csv(spark, path, df.schema), df)
    records = []
    for part in Path(path).glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            records += [
                (row["text"] or None, float(row["v"])) for row in csv.DictReader(file)
            ]
    assert_same_rows(records, df)


def test_feather_files_are_split_by_size_and_readable_by_arrow(spark, tmp_path):
    df = spark.range(50_000, numPartitions=2).selectExpr(
        "id", "if(id % 2 = 0, '', NULL) AS text"
    )
    write_feather(df, str(tmp_path / "out.feather"), target_file_bytes=1)
    parts = [
        pyarrow.feather.read_table(p)
        for p in (tmp_path / "out.feather").glob("*.feather")
    ]
    assert len(parts) > 2
    assert pa.concat_tables(parts).sort_by("id").equals(df.toArrow())


def test_failed_feather_job_leaves_no_files(spark, tmp_path):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "1 / (id - 39999) AS fails_at_the_end"
    )
    with pytest.raises(PySparkException):
        write_feather(df, str(tmp_path / "out.feather"))
    assert not [path for path in (tmp_path / "out.feather").glob("*") if path.is_file()]


def test_task_retry_does_not_duplicate_feather_files(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up outage")

    df = spark.range(200_000, numPartitions=2).mapInArrow(fail_once, "id long")
    write_feather(df, str(tmp_path / "out.feather"), target_file_bytes=1)
    written_df = read_table(spark, str(tmp_path / "out.feather"))
    assert written_df.count() == written_df.distinct().count() == 200_000


def test_incomplete_feather_output_is_rejected(spark, tmp_path):
    path = Path(
        write_table(spark.range(10, numPartitions=2), str(tmp_path / "out"), "feather")
    )
    part = next(path.glob("*.feather"))
    part.rename(part.with_suffix(".txt"))
    with pytest.raises(OSError, match="did not finish"):
        read_table(spark, str(path))


def test_driver_does_not_rename_feather_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(SharedPath, "rename")
    write_feather(spark.range(100, numPartitions=20), str(tmp_path / "out.feather"))
    suffixes = [path.suffix for path in (tmp_path / "out.feather").glob("[!.]*")]
    assert sorted(suffixes) == ["", *[".feather"] * 20]


def test_large_feather_schema_round_trips(spark, tmp_path):
    df = spark.range(3).toDF("x" * (300 << 10))
    assert (
        read_table(spark, write_table(df, f"{tmp_path}/out", "feather")).schema
        == df.schema
    )
