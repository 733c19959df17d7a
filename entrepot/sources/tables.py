"""Read tables with unknown schemas, choosing the format by file extension."""

import logging
import posixpath
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from entrepot.functions.columns import sanitize_column_names
from entrepot.functions.fields import MISSING_TOKENS, unquote_field
from entrepot.operators.profiling import (
    explode_fields,
    compatible_type_mask,
    infer_narrowest_type,
)
from entrepot.sources.folder import CsvFile, read_headers
from entrepot.sources.outputs import read_feather
from entrepot.sources.records import mark_plain, read_records, cache_record_ranges
from entrepot.storage.files import SharedPath, literal_path

logger = logging.getLogger(__name__)

# The name and type of each column of a CSV file, in header order.
Layout = tuple[tuple[str, str], ...]

SOURCE_COLUMN = "source_file"


def read_table(spark: SparkSession, path: str, *extra_paths: str) -> DataFrame:
    """Read ``.csv`` with an inferred schema, or ``.parquet`` or ``.feather`` with the stored one.

    Each path is a file or a directory of part files. All paths must have the same extension and
    columns. Unsupported extensions raise ValueError. CSV records whose field count differs from
    the header are skipped, and the skipped count is logged per file.
    """
    paths = [path, *extra_paths]
    suffixes = {posixpath.splitext(p.rstrip("/"))[1] for p in paths}
    if suffixes == {".csv"}:
        return _read_csv(spark, paths)
    if suffixes == {".parquet"}:
        return spark.read.parquet(*map(literal_path, paths))
    if suffixes == {".feather"}:
        return read_feather(spark, *paths)
    raise ValueError(
        f"Cannot read {path}: the suffix must be .csv, .parquet or .feather"
    )


def infer_layouts(
    spark: SparkSession, files: Sequence[CsvFile]
) -> list[tuple[CsvFile, Layout, int]]:
    """Return each file with its layout and record count, inferred in one pass over all files.

    The returned files cache their record boundaries, so :func:`read_with_layout` does not need to
    scan for them again.
    """
    files = cache_record_ranges(spark, mark_plain(spark, files))
    types = defaultdict(dict)
    record_counts = defaultdict(int)
    for column in _infer_columns(read_records(spark, files), table=F.col("file_path")):
        types[column.table][column.ordinal] = column.data_type
        record_counts[column.table] = column.records
    return [
        (file, _layout(file, types[file.name]), record_counts[file.name])
        for file in files
    ]


def read_with_layout(
    spark: SparkSession, files: Sequence[CsvFile], layout: Layout
) -> DataFrame:
    """Read the records whose field count matches the header and cast them to ``layout``.

    Values are trimmed and missing values become null. ``SOURCE_COLUMN`` holds the source file name.
    """
    return _cast_to_layout(read_records(spark, files).filter("complete"), layout)


def _read_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    listing = [file for path in paths for file in SharedPath(spark, path).files()]
    files = read_headers(
        spark, [f for f in listing if f.name.endswith(".csv") and f.size_bytes]
    )
    if len({file.columns for file in files}) != 1 or len({f.name for f in files}) < len(
        files
    ):
        raise ValueError(
            f"The files of {paths[0]} must have one header and different names"
        )
    records = read_records(spark, files)
    types = {
        c.ordinal: c.data_type for c in _infer_columns(records, table=F.lit(paths[0]))
    }
    return _cast_to_layout(records.filter("complete"), _layout(files[0], types)).drop(
        SOURCE_COLUMN
    )


def _infer_columns(records: DataFrame, table: Column) -> list[Row]:
    """Return the inferred type and record count per table and column, logging skipped counts."""
    fields = F.when(F.col("complete"), F.col("fields")).otherwise(F.array(F.lit("")))
    skipped_in = F.when(~F.col("complete"), F.col("file_path")).alias("skipped_in")
    data_type = infer_narrowest_type(compatible_type_mask(F.col("text"))).alias(
        "data_type"
    )
    stats = (
        explode_fields(records.withColumn("fields", fields), "complete")
        .groupBy(table.alias("table"), "ordinal", skipped_in)
        .agg(data_type, F.count("*").alias("records"))
        .collect()
    )
    for name, count in sorted(
        (row.skipped_in, row.records) for row in stats if row.skipped_in
    ):
        logger.warning(
            "Skipped %d records of %s that do not fit its header", count, name
        )
    return [row for row in stats if not row.skipped_in]


def _layout(file: CsvFile, types: Mapping[int, str]) -> Layout:
    names = enumerate(sanitize_column_names(file.columns, taken=[SOURCE_COLUMN]), 1)
    return tuple((name, types.get(ordinal, "string")) for ordinal, name in names)


def _cast_to_layout(records: DataFrame, layout: Layout) -> DataFrame:
    text_cols = {
        f"c{index}": unquote_field(F.get("fields", index))
        for index in range(len(layout))
    }
    cleaned_df = records.withColumns(text_cols).replace(
        list(MISSING_TOKENS), None, list(text_cols)
    )
    casts = [
        f"CAST(c{index} AS {data_type})" for index, (_, data_type) in enumerate(layout)
    ]
    typed_df = cleaned_df.selectExpr("file_path", *casts)
    return typed_df.toDF(SOURCE_COLUMN, *(name for name, _ in layout))
