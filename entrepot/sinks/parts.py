"""Part file writer for formats that are encoded in Python tasks.

Each task writes to a staging directory and, after processing all its rows, moves its files to the
output directory. File names include the run ID and task attempt ID, so the job commit only has to
delete files from uncommitted attempts, of which there are normally none. If the job fails, all
files from the run are deleted.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fnmatch import fnmatch
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from entrepot.session import run_concurrently
from entrepot.storage.direct import DirectPath, is_reachable
from entrepot.storage.files import FileInfo, SharedPath

STAGING_PREFIX = "_drafts-"

# Extension used by Spark's text writer, the fallback when tasks cannot access storage directly.
IN_PROGRESS_SUFFIX = ".txt"


@dataclass(frozen=True)
class PartFormat:
    """A part file format. ``encode`` consumes zero or more batches and returns one file's bytes.

    All files of a format must end in the same ASCII character.
    """

    suffix: str
    encode: Callable[[Iterator[pa.RecordBatch]], bytes]

    def files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for first_batch in batches:
            yield self.encode(chain([first_batch], batches))


def write_parts(
    rows: DataFrame, path: str, part_format: PartFormat, replace: bool
) -> None:
    """Write ``rows`` as ``part-*<suffix>`` files under ``path``, or one zero-row file if empty.

    The path must not already exist unless ``replace`` is True.
    """
    spark = rows.sparkSession
    # An empty partitioned write makes Spark prepare the directory without creating any files.
    empty_writer = _text_writer(
        spark.range(0).withColumn("line", F.lit(""))
    ).partitionBy("id")
    empty_writer.mode("overwrite" if replace else "errorifexists").text(path)
    uri = SharedPath(spark, path).uri()
    write = _write_in_tasks if is_reachable(uri) else _write_through_spark
    if not write(rows, uri, part_format):
        empty_file = part_format.encode(iter([]))
        SharedPath(spark, f"{path}/part-00000{part_format.suffix}").write_bytes(
            empty_file
        )
    SharedPath(spark, f"{path}/_SUCCESS").write_bytes(b"")


def list_committed_parts(spark: SparkSession, path: str, suffix: str) -> list[FileInfo]:
    """List the files with ``suffix`` at ``path``. Raises OSError if the write is incomplete."""
    output_dir = SharedPath(spark, path)
    files = output_dir.files()
    has_staging_dir = any(
        name.startswith(STAGING_PREFIX) for name in output_dir.subfolders()
    )
    if has_staging_dir or any(
        fnmatch(file.name, f"part-*{IN_PROGRESS_SUFFIX}") for file in files
    ):
        raise OSError(f"The job that wrote {path} did not finish")
    return [file for file in files if file.name.endswith(suffix)]


def _write_in_tasks(rows: DataFrame, uri: str, part_format: PartFormat) -> bool:
    run_id = uuid.uuid4().hex
    output_dir = DirectPath.of(uri)
    staging_dir = f"{output_dir.path}/{STAGING_PREFIX}{run_id}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        target = DirectPath.of(uri)
        names = []
        prefix = f"part-{task.partitionId():05}-{run_id}-{task.taskAttemptId()}"
        for content in part_format.files(batches):
            names.append(f"{prefix}-{len(names):03}{part_format.suffix}")
            with target.system.open_output_stream(
                f"{staging_dir}/{names[-1]}", None
            ) as file:
                file.write(content)
        for name in names:
            target.system.move(f"{staging_dir}/{name}", f"{target.path}/{name}")
        if names:
            yield pa.record_batch({"attempt": [task.taskAttemptId()]})

    output_dir.system.create_dir(staging_dir)
    committed_attempts = set()
    try:
        committed_attempts = {
            row.attempt
            for row in rows.mapInArrow(write_partition, "attempt long").collect()
        }
    finally:
        # Delete the staging directory first so attempts that are still running cannot publish.
        output_dir.system.delete_dir(staging_dir)
        for file in output_dir.system.get_file_info(FileSelector(output_dir.path)):
            run_match = re.match(rf"part-\d+-{run_id}-(\d+)-", file.base_name)
            if run_match and int(run_match[1]) not in committed_attempts:
                output_dir.system.delete_file(file.path)
    return bool(committed_attempts)


def _write_through_spark(rows: DataFrame, uri: str, part_format: PartFormat) -> bool:
    """Write files with Spark's text writer and rename them, for storage only Hadoop can access."""
    spark = rows.sparkSession
    empty_file = part_format.encode(iter([]))

    # The writer appends a line separator to every row, so use each file's last byte as lineSep.
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"content": [file[:-1]]})
            for file in part_format.files(batches)
        )

    def commit_file(file: FileInfo) -> None:
        part = SharedPath(spark, file.path)
        if file.size_bytes == 0:
            part.write_bytes(empty_file)
        part.rename(f"{file.path.removesuffix(IN_PROGRESS_SUFFIX)}{part_format.suffix}")

    encoded_df = rows.mapInArrow(encode_partition, "content binary").select(
        F.col("content").cast("string")
    )
    writer = _text_writer(encoded_df).mode("append").option("maxRecordsPerFile", 1)
    writer.text(uri, compression="none", lineSep=empty_file[-1:].decode())
    pending_files = [
        f for f in SharedPath(spark, uri).files() if f.name.endswith(IN_PROGRESS_SUFFIX)
    ]
    return bool(run_concurrently(spark, commit_file, pending_files))


def _text_writer(rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
