"""Test the end-to-end job, the resumable load and the CLI."""

import csv
import json
from pathlib import Path

import pytest

from entrepot.cli import main
from entrepot.operators.enrichment import ENRICHED_COLUMNS
from entrepot.operators.summary import REPORT_SCHEMA
from entrepot.plans.folder_load import FolderLoad
from entrepot.plans.folder_run import process_folder, read_run_records
from entrepot.queries.summaries import top_exporters
from entrepot.sinks.formats import WRITERS
from entrepot.sources import records
from entrepot.sources.outputs import read_report
from entrepot.sources.tables import read_table
from entrepot.storage.files import SharedPath
from tests.folders import LOOKUP_FILES, RELEASE_FILES, write_files
from tests.support import assert_same_rows


@pytest.fixture
def release(tmp_path) -> str:
    return write_files(tmp_path / "in", RELEASE_FILES)


@pytest.mark.parametrize("file_format", WRITERS)
def test_run_writes_data_summary_and_metadata(
    spark, release, tmp_path, caplog, file_format
):
    progress = []
    result = process_folder(
        spark,
        release,
        str(tmp_path / "trade.out"),
        use_sample=False,
        file_format=file_format,
        on_progress=lambda percent, _message: progress.append(percent),
    )
    assert progress == sorted(progress) and progress[-1] == 100
    assert "Dropped TRADE_HS_2022.csv" in caplog.text

    output_df = read_table(spark, result.data_path)
    assert (tuple(output_df.columns), output_df.count()) == (ENRICHED_COLUMNS, 6)

    (summary_path,) = (tmp_path / "trade_summary.csv").glob("*.csv")
    assert list(csv.reader(summary_path.read_text().splitlines())) == [
        REPORT_SCHEMA.names,
        ["Alpha", "20.0", "010121", 'Horses, "live"', "20.0", "2020", "37.5"]
        + ["Total Trade Value", "48.0"],
        [
            "Naland",
            "20.0",
            "100199",
            "Wheat",
            "20.0",
            "2021",
            "10.5",
            "Unique Countries",
            "8.0",
        ],
        ["Delta, Rep.", "1.0", "", "", "", "", "", "Unique Products", "3.0"],
    ]

    expected_metadata = {
        "input_directory": release,
        "output_file": str(tmp_path / f"trade.{file_format}"),
        "file_format": file_format,
        "use_sample": False,
        "sample_fraction": None,
        "seed": 42,
        "total_rows_processed": 6,
        "total_files_processed": 3,
        "files_failed": 1,
    }
    assert (
        json.loads((tmp_path / "trade_metadata.json").read_text()) == expected_metadata
    )
    assert (
        read_run_records(spark, f"{tmp_path}/*_metadata.json").first().asDict()
        == expected_metadata
    )


@pytest.mark.parametrize(("rows", "drawn"), [(250, 2), (50, 0)])
def test_default_run_summarises_one_percent_sample(spark, tmp_path, rows, drawn):
    files = {
        **LOOKUP_FILES,
        "TRADE_HS.csv": "t,i,j,k,v,q\n" + "2020,1,2,100199,3,1\n" * rows,
    }
    result = process_folder(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert read_table(spark, result.data_path).count() == drawn
    assert result.record.total_rows_processed == drawn
    assert (
        read_report(spark, result.summary_path, REPORT_SCHEMA).first().value
        == 3 * drawn
    )


def test_extra_columns_do_not_overwrite_standard_columns(spark, tmp_path):
    files = {
        "TRADE_HS.csv": "t,i,j,k,v,q,description,region\n2020,1,2,01,1,1,own,sea\n",
        "country_codes.csv": "country_code,country_name,region,v\n1,A,north,x\n2,B,south,y\n",
        "product_codes.csv": "code,description\n01,Horses\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    result = process_folder(spark, input_dir, str(tmp_path / "out"), sample_fraction=1)
    row = read_table(spark, result.data_path).first().asDict()
    assert (row["v"], row["description"]) == (1.0, "Horses")
    assert {
        name: value for name, value in row.items() if name not in ENRICHED_COLUMNS
    } == {
        "description_2": "own",
        "region": "sea",
        "region_2": "north",
        "v_2": "x",
        "region_importer": "south",
        "v_importer": "y",
    }


@pytest.mark.parametrize("setting", [{"file_format": "xlsx"}, {"sample_fraction": 2}])
def test_settings_are_validated_before_reading_input(spark, setting):
    with pytest.raises(ValueError):
        process_folder(spark, "/no/such/folder", "/no/such/output", **setting)


def test_rejects_output_path_that_overwrites_input(spark, release):
    with pytest.raises(ValueError, match="would replace the input"):
        process_folder(
            spark, release, f"{release}/TRADE_HS_2020.out", file_format="csv"
        )


def test_run_and_load_fail_without_valid_flow_file(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {**LOOKUP_FILES, "TRADE_HS.csv": "t,i\n1,2\n"}
    )
    with pytest.raises(ValueError, match="no sound flow file"):
        process_folder(spark, input_dir, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="no sound flow file"):
        FolderLoad(spark, input_dir, str(tmp_path / "load")).run()


def test_load_resumes_without_duplicates_after_failure_before_commit(
    spark, release, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise OSError("made-up outage")

    output_dir = str(tmp_path / "load")
    FolderLoad(spark, release, output_dir).run(max_files=1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "publish", fail_publish)
        FolderLoad(spark, release, output_dir).run()

    resumed_load = FolderLoad(spark, release, output_dir)
    assert spark.read.parquet(f"{output_dir}/flows/batch_no=2").count() == 2
    assert resumed_load.rows().count() == 4
    resumed_load.run(max_batch_bytes=1)
    # Run 2 failed before committing its batch.
    assert_same_rows(
        resumed_load.report(),
        [
            ("TRADE_HS_2020.csv", 1, "loaded", 4, 37.5),
            ("TRADE_HS_2021.csv", 3, "loaded", 2, 10.5),
            ("TRADE_HS_2022.csv", 3, "failed", 0, 0.0),
        ],
    )
    assert spark.read.parquet(f"{output_dir}/flows").count() == 6

    files_before_rerun = sorted(Path(output_dir).rglob("*"))
    FolderLoad(spark, release, output_dir).run()
    assert sorted(Path(output_dir).rglob("*")) == files_before_rerun


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("check {release}", "bad_records"),
        ("preview {release}", "Naland"),
        ("profile {release} --catalog {output}", "bigint"),
        ("keys {release}", "country_code"),
        ("quarantine {release} {output}", "missing_key"),
        ("convert {release} {output}", "product_codes.csv.parquet"),
        ("load {release} {output}", "loaded"),
    ],
)
def test_commands_print_results(spark, release, tmp_path, capsys, command, shown):
    assert main(command.format(release=release, output=tmp_path / "out").split()) == 0
    assert shown in capsys.readouterr().out


def test_report_is_written_without_truncation(spark, tmp_path):
    column_indices = range(300)
    text = (
        ",".join(f"c{n}" for n in column_indices)
        + ("\n" + ",".join("x" * 99 for _ in column_indices)) * 5
    )
    input_dir = write_files(tmp_path / "in", {"wide.csv": text})
    assert main(["preview", input_dir, f"--output={tmp_path}/preview"]) == 0
    preview_df = read_table(spark, f"{tmp_path}/preview.parquet")
    assert preview_df.filter("length(field_text) = 99").count() == 1500


def test_process_command_forwards_options(spark, release, tmp_path, capsys):
    options = "--format csv --fraction 0.5 --seed 7 --flow-marker 2020".split()
    assert main(["process", release, str(tmp_path / "out"), *options]) == 0
    metadata = json.loads((tmp_path / "out_metadata.json").read_text())
    assert list(metadata.values())[2:] == ["csv", True, 0.5, 7, 1, 1, 0]
    assert main(["process", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "No such file or folder" in capsys.readouterr().err


def test_query_command_prints_or_writes_result(spark, awkward_dir, tmp_path, capsys):
    assert main(["query", "summaries.top_exporters", awkward_dir]) == 0
    assert "Naland" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "summaries.summary_metrics",
                awkward_dir,
                f"--output={tmp_path}/m",
            ]
        )
        == 0
    )
    assert read_table(spark, f"{tmp_path}/m.parquet").count() == 1
    assert [
        main(["query", name, awkward_dir]) for name in ("summaries", "no.such", "")
    ] == [1] * 3


def test_stored_release_does_not_double_count_reissued_year(spark, release, tmp_path):
    write_files(
        Path(release), {"TRADE_HS_2021b.csv": "t,i,j,k,v,q\n2021,4,1,100199,30,NA\n"}
    )
    assert main(["store", release, str(tmp_path / "data")]) == 0
    assert_same_rows(
        top_exporters(spark, str(tmp_path / "data")),
        [(1, "Delta, Rep.", 30.0), (2, "Alpha", 20.0), (3, "Naland", 20.0)],
    )
