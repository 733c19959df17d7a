"""Feather output: a directory of Arrow IPC files that share one schema."""

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from entrepot.sinks.parts import PartFormat, write_parts

SUFFIX = ".feather"

# A task buffers one encoded file in memory and rolls over to a new file at this size.
TARGET_FILE_BYTES = 64 << 20


def write_feather(
    rows: DataFrame, path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write ``rows`` as ``part-*.feather`` files under ``path``, overwriting existing output."""
    encode = partial(
        _encode, schema=to_arrow_schema(rows.schema), target_bytes=target_file_bytes
    )
    write_parts(rows, path, PartFormat(SUFFIX, encode), replace=True)


def _encode(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, target_bytes: int
) -> bytes:
    """Encode one file, consuming ``batches`` until it reaches ``target_bytes`` or they run out."""
    buffer = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_file(buffer, schema, options=options) as writer:
        for batch in batches:
            writer.write_batch(batch.cast(schema))
            if buffer.tell() >= target_bytes:
                break
    return buffer.getvalue().to_pybytes()
