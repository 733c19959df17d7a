"""Read the records of arbitrary CSV files as arrays of fields.

Spark's CSV reader pads short records, truncates long ones and applies one schema to all files by
position. Validation and profiling need the raw records, so files are read as text and parsed with
column expressions. Spark's line scan is used when each line is known to be one record, and
:mod:`entrepot.sources.pieces` otherwise. Both produce the same records, with these columns:

``file_path``  the file name within its directory
``position``   sort key within a file; its ``number`` is consecutive within a ``block``
``fields``     the record's fields, still quoted
``complete``   whether the field count matches the header
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrepot.functions.columns import with_pushdown_barrier
from entrepot.functions.fields import (
    is_blank,
    leaves_quote_open,
    split_fields,
    split_records,
)
from entrepot.scaling.joins import broadcast_if_small
from entrepot.sources import pieces
from entrepot.sources.folder import CsvFile
from entrepot.sources.metadata import create_metadata_df
from entrepot.storage.direct import is_reachable
from entrepot.storage.files import literal_path
from entrepot.storage.workspace import checkpoint_df

# Head sizes to try in order when reading a file's first records. Small files are read in full.
FILE_HEAD_BYTES = (16 << 10, 4 << 20)
SMALL_FILE_BYTES = 512 << 10

# Broadcast threshold for file metadata, large enough for millions of files.
MAX_FILE_METADATA_BYTES = 256 << 20


def read_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read every ``line`` of the files, including headers and blank lines.

    For files marked ``multiline``, each record is returned as a single row. ``block`` is the byte
    offset of the split that a line was read from.
    """
    scannable = [file for file in files if _supports_line_scan(file)]
    lines = spark.read.text([literal_path(file.path) for file in scannable]).select(
        pieces.scanned_file_name(),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    if chunked_files := [file for file in files if not _supports_line_scan(file)]:
        records = _split_into_records(_read_file_chunks(spark, chunked_files)).drop(
            "place"
        )
        lines = lines.union(records) if scannable else records
    return lines


def sample_lines(
    spark: SparkSession, files: Sequence[CsvFile], fraction: float
) -> DataFrame:
    """Sample a ``fraction`` of the lines, reusing cached samples (``kept``) if large enough."""
    names_by_sample = defaultdict(list)
    for file in files:
        names_by_sample[file.kept].append(file.name)
    if not names_by_sample or any(
        s is None or s.share < fraction for s in names_by_sample
    ):
        return read_lines(spark, files).sample(fraction, seed=0).drop("block")
    dfs = (
        s.table.filter(F.col("file_path").isin(names_by_sample[s]))
        for s in names_by_sample
    )
    return reduce(DataFrame.union, dfs).filter(F.col("draw") < fraction).drop("draw")


def mark_multiline(spark: SparkSession, files: Sequence[CsvFile]) -> list[CsvFile]:
    """Return the files, setting ``multiline`` on those where a line ends inside a quoted field."""
    return _mark_multiline_from_lines(read_lines(spark, files), files)


def mark_multiline_from_heads(
    spark: SparkSession, files: Sequence[CsvFile]
) -> list[CsvFile]:
    """Like :func:`mark_multiline`, but inspect only the heads of large files."""
    large_files = [
        f for f in files if f.size_bytes > pieces.CHUNK_BYTES and _supports_line_scan(f)
    ]
    if not large_files:
        return list(files)
    heads = pieces.read_file_heads(spark, large_files, FILE_HEAD_BYTES[0])
    return _mark_multiline_from_lines(
        heads.withColumn("line", F.explode(F.split("text", r"[\r\n]"))), files
    )


def mark_plain(
    spark: SparkSession, files: Sequence[CsvFile], chunk_bytes: int = pieces.CHUNK_BYTES
) -> list[CsvFile]:
    """Return the files, scanning large ones once to set ``plain`` where it is still unknown."""
    unchecked_files = [
        file for file in files if file.plain is None and _supports_line_scan(file)
    ]
    large_files = [file for file in unchecked_files if file.size_bytes > chunk_bytes]
    if not large_files:
        return list(files)
    # A line scan cannot identify the first line, so the header must appear exactly once.
    is_header = _is_header(large_files)
    flagged_df = read_lines(spark, large_files).filter(
        is_header | leaves_quote_open(F.col("line"))
    )
    checks_df = flagged_df.groupBy("file_path").agg(
        F.count("*") == 1, F.bool_and(is_header)
    )
    plain_names = {name for name, *checks in checks_df.collect() if all(checks)}
    updated = {
        file.name: replace(file, plain=file.name in plain_names) for file in large_files
    }
    return [updated.get(file.name, file) for file in files]


def cache_record_ranges(spark: SparkSession, files: Sequence[CsvFile]) -> list[CsvFile]:
    """Return the files, attaching checkpointed ``ranges`` to those that are read by byte range.

    Otherwise, every read of such a file would need an extra pass to find the record boundaries.
    """
    large_files = [
        f
        for f in files
        if f.size_bytes > pieces.CHUNK_BYTES and not _supports_line_scan(f)
    ]
    if not large_files or not is_reachable(large_files[0].path):
        return list(files)
    ranges = checkpoint_df(pieces.record_ranges(spark, large_files))
    names = {f.name for f in large_files}
    return [
        replace(file, ranges=ranges) if file.name in names else file for file in files
    ]


def with_file_metadata(df: DataFrame, metadata: Iterable[tuple], ddl: str) -> DataFrame:
    """Join per-file metadata to ``df``. Each tuple holds a file name, then the ``ddl`` columns."""
    metadata_df = create_metadata_df(
        df.sparkSession, metadata, f"file_path string, {ddl}"
    )
    return df.join(
        broadcast_if_small(metadata_df, MAX_FILE_METADATA_BYTES), "file_path"
    )


def header_columns(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Return one row per file and header column, with a 1-based ``ordinal``."""
    rows = [
        (f.name, ordinal, name)
        for f in files
        for ordinal, name in enumerate(f.columns, 1)
    ]
    return create_metadata_df(
        spark, rows, "file_path string, ordinal int, column_name string"
    )


def read_records(
    spark: SparkSession, files: Sequence[CsvFile], chunk_bytes: int = pieces.CHUNK_BYTES
) -> DataFrame:
    """Read all records of the files, preserving line breaks inside quoted fields."""
    files = mark_plain(spark, files, chunk_bytes)
    chunked_files = [file for file in files if not file.plain]
    lines = _split_without_header(_read_file_chunks(spark, chunked_files, chunk_bytes))
    if plain_files := [file for file in files if file.plain]:
        lines = lines.union(
            read_lines(spark, plain_files).filter(~_is_header(plain_files))
        )
    return _parse_fields(lines, files)


def read_first_records(
    spark: SparkSession,
    files: Sequence[CsvFile],
    count: int,
    only_complete: bool = False,
    short_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Read the first ``count`` records of each file, with a 1-based ``row_no``.

    Only the head of a large file is read, unless it contains too few records.
    """
    predicate = F.col("complete") if only_complete else F.lit(True)
    dfs = []
    for size in FILE_HEAD_BYTES:
        if large_files := [
            file for file in files if file.size_bytes > max(size, short_file_bytes)
        ]:
            heads = _split_without_header(
                pieces.read_file_heads(spark, large_files, size)
            )
            heads = checkpoint_df(_parse_fields(heads, large_files).filter(predicate))
            counts = heads.groupBy("file_path").count().collect()
            finished_names = {
                name for name, num_records in counts if num_records >= count
            }
            dfs.append(heads.filter(F.col("file_path").isin(list(finished_names))))
            files = [file for file in files if file.name not in finished_names]
    dfs.append(read_records(spark, files).filter(predicate))
    row_no = F.row_number().over(Window.partitionBy("file_path").orderBy("position"))
    numbered_df = reduce(DataFrame.unionByName, dfs).withColumn("row_no", row_no)
    return numbered_df.filter(F.col("row_no") <= count)


def _mark_multiline_from_lines(
    lines: DataFrame, files: Sequence[CsvFile]
) -> list[CsvFile]:
    open_quote_lines = lines.filter(leaves_quote_open(F.col("line")))
    names = {
        name for (name,) in open_quote_lines.select("file_path").distinct().collect()
    }
    return [
        replace(file, multiline=True) if file.name in names else file for file in files
    ]


def _supports_line_scan(file: CsvFile) -> bool:
    return pieces.is_scannable(file) and not file.multiline and file.plain is not False


def _is_header(files: Sequence[CsvFile]) -> Column:
    return F.col("line").isin(list({file.header for file in files}))


def _read_file_chunks(
    spark: SparkSession, files: Sequence[CsvFile], chunk_bytes: int = pieces.CHUNK_BYTES
) -> DataFrame:
    files_by_ranges = defaultdict(list)
    for file in files:
        files_by_ranges[file.ranges].append(file)
    dfs = [
        pieces.read_chunks(spark, files_by_ranges[ranges], chunk_bytes, ranges)
        for ranges in files_by_ranges
    ]
    return reduce(DataFrame.union, dfs) if dfs else pieces.read_chunks(spark, [])


def _split_into_records(texts: DataFrame) -> DataFrame:
    """Explode each chunk into records, numbered from 1 in ``place``.

    Row 0 holds the header for a file's first chunk, and a blank line for other chunks.
    """
    first_line = F.regexp_extract("text", r"\A[^\r\n]*+", 0)
    lines = F.array_prepend(split_records(F.col("body")), F.col("header"))
    return (
        texts.withColumn(
            "header", F.when(F.col("block") == 0, first_line).otherwise("")
        )
        .withColumn("body", F.substr("text", F.length("header") + 1))
        .select("file_path", "block", F.posexplode(lines).alias("place", "line"))
    )


def _split_without_header(texts: DataFrame) -> DataFrame:
    return _split_into_records(texts).filter("place > 0").drop("place")


def _parse_fields(lines: DataFrame, files: Sequence[CsvFile]) -> DataFrame:
    line = F.col("line")
    position = F.struct("block", F.monotonically_increasing_id().alias("number"))
    records = (
        lines.filter(~is_blank(line))
        .withColumn("position", position)
        .select(
            "file_path",
            "position",
            with_pushdown_barrier(split_fields(line)).alias("fields"),
        )
    )
    if len(files) == 1:
        return records.withColumn("complete", F.size("fields") == len(files[0].columns))
    records = with_file_metadata(
        records, [(f.name, len(f.columns)) for f in files], "width int"
    )
    return records.withColumn("complete", F.size("fields") == F.col("width")).drop(
        "width"
    )
