"""Readers for output written by the sinks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from entrepot.sinks.feather import SUFFIX
from entrepot.sinks.formats import CSV_DIALECT
from entrepot.sinks.parts import list_committed_parts
from entrepot.storage.files import SharedPath, literal_path

# A Feather file starts with padded magic bytes, then a continuation marker and the schema length.
FEATHER_SIGNATURE_BYTES = 8
FEATHER_SCHEMA_LENGTH = slice(12, 16)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet output with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(literal_path(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV output with an explicit schema. Empty strings become null; malformed rows fail."""
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(literal_path(path), multiLine=True, mode="FAILFAST")


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a single-file report, restoring ``pos`` from the row order."""
    pos = (F.monotonically_increasing_id() + 1).cast("int")
    return read_csv(spark, path, schema).coalesce(1).select(pos.alias("pos"), "*")


def read_feather(spark: SparkSession, path: str, *extra_paths: str) -> DataFrame:
    """Read Feather files or directories that share a schema. Tasks decode one file at a time."""
    files = [
        file
        for p in (path, *extra_paths)
        for file in list_committed_parts(spark, p, SUFFIX)
    ]
    if not files:
        raise FileNotFoundError(f"No Feather file at {path}")
    first_file = SharedPath(spark, files[0].path)
    length = first_file.read_bytes(FEATHER_SCHEMA_LENGTH.stop)[FEATHER_SCHEMA_LENGTH]
    header = first_file.read_bytes(
        FEATHER_SCHEMA_LENGTH.stop + int.from_bytes(length, "little")
    )
    schema = pa.ipc.open_stream(header[FEATHER_SIGNATURE_BYTES:]).schema
    paths = [literal_path(p) for p in (path, *extra_paths)]
    binary_df = spark.read.load(
        paths, "binaryFile", pathGlobFilter=f"*{SUFFIX}"
    ).select("content")
    return binary_df.mapInArrow(
        _decode_files, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            reader = pa.ipc.open_file(content.as_buffer())
            yield from map(reader.get_batch, range(reader.num_record_batches))
