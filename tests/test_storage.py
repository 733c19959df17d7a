"""Tests for shared storage: non-local file systems and the scratch directory."""

from types import SimpleNamespace

import pytest

from entrepot.operators.profiling import preview
from entrepot.plans.folder_run import process_folder
from entrepot.sources.folder import ReleaseFolder, FileRole
from entrepot.sources.records import SMALL_FILE_BYTES
from entrepot.sources.tables import read_table
from entrepot.storage.files import SharedPath
from entrepot.storage.workspace import scratch_path, get_checkpoint_dir
from tests.folders import RELEASE_FILES, write_files


def test_preview_reads_only_first_rows_on_filesystem_unsupported_by_arrow(
    spark, tmp_path, mounted
):
    write_files(
        tmp_path / "in",
        {"long.csv": "x\n" + f"{'y' * 999}\n" * (SMALL_FILE_BYTES // 500)},
    )
    preview_df = preview(
        spark, ReleaseFolder(spark, f"{mounted}/in").csv_files(FileRole.OTHER)
    )
    (tmp_path / "in" / "long.csv").unlink()
    assert preview_df.count() == 5


def test_read_error_includes_file_name(spark, tmp_path, mounted):
    write_files(tmp_path / "in", {**RELEASE_FILES, "_TRADE_HS.csv": "t,i,j,k,v,q\n"})
    with pytest.raises(OSError, match="_TRADE_HS.csv"):
        process_folder(spark, f"{mounted}/in", f"{mounted}/out")


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path / "1.json"))
    path.publish(b"first")
    with pytest.raises(FileExistsError):
        path.publish(b"second")
    assert path.read_bytes() == b"first"


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "anything")


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
