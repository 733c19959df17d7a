"""Read CSV files as text chunks aligned to record boundaries.

A line break inside a quoted field does not end a record, so multiline files cannot be split at
arbitrary lines. Tasks first scan the quote state at both ends of each byte range. Combining a
file's states in order gives the record boundaries, and tasks then read the aligned ranges. Only
the quote states are shuffled.

All readers here return ``file_path``, the chunk's byte offset as ``block``, and its ``text``.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entrepot.functions.columns import decode_path
from entrepot.functions.fields import FIELD_PATTERN, QUOTED_CONTENT_PATTERN
from entrepot.session import run_concurrently
from entrepot.sources.metadata import create_metadata_df
from entrepot.storage.direct import DirectPath, is_reachable
from entrepot.storage.files import FileInfo, SharedPath, literal_path

CHUNK_BYTES = 4 << 20
CHUNKS_PER_TASK = 32
LINE_SEARCH_BYTES = 16 << 10

CHUNK_DDL = "file_path string, block long, text string"
RANGE_DDL = "file_path string, path string, size long, start long, end long"
QUOTE_STATE_DDL = f"{RANGE_DDL}, closes boolean, cut long, ends_open boolean, ends_open_if_continued boolean"

LINE_END = re.compile(rb"[\r\n]")
# The header is always the first line, even if it has an unclosed quote.
HEADER = re.compile(rb"[^\r\n]*")
REST_OF_RECORD = re.compile(rf"(?:,{FIELD_PATTERN})*".encode())
# The capture group matches if the field ends with a valid closing quote.
REST_OF_QUOTED_FIELD = re.compile(rf'{QUOTED_CONTENT_PATTERN}"((?![^,\r\n]))?'.encode())
# The capture group matches if the text ends inside the field.
QUOTED_FIELD = re.compile(
    rf'"(?<![^,\r\n]"){QUOTED_CONTENT_PATTERN}(?:"(?![^,\r\n])|(\Z))'.encode()
)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


def is_scannable(file: FileInfo) -> bool:
    """Return whether Spark can scan the file.

    Spark skips names that start with ``_`` or ``.``, and fails on names containing a colon.
    """
    return not file.name.startswith(("_", ".")) and ":" not in file.name


def scanned_file_name() -> Column:
    """Return the decoded source file name of each scanned row as ``file_path``."""
    return decode_path(F.col("_metadata.file_name")).alias("file_path")


def read_chunks(
    spark: SparkSession,
    files: Sequence[FileInfo],
    chunk_bytes: int = CHUNK_BYTES,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Read files in chunks of about ``chunk_bytes``, or whole if tasks cannot read byte ranges.

    Pass ``ranges`` to reuse precomputed :func:`record_ranges` that cover the files. Raises OSError
    for a file that neither Spark nor a Python task can read.
    """
    if ranges is not None:
        return _read_ranges(
            ranges.where(F.col("path").isin([file.path for file in files]))
        )
    whole_files = [f for f in files if is_scannable(f) and f.size_bytes <= chunk_bytes]
    chunked_files = [
        f for f in files if not is_scannable(f) or f.size_bytes > chunk_bytes
    ]
    if chunked_files and not is_reachable(chunked_files[0].path):
        if unreadable := [
            file.path for file in chunked_files if not is_scannable(file)
        ]:
            raise OSError(
                f"Cannot read {', '.join(unreadable)} under that name on this storage"
            )
        whole_files, chunked_files = files, []
    scan_df = spark.read.text(
        [literal_path(file.path) for file in whole_files], wholetext=True
    )
    text = F.ltrim("value", F.lit(BYTE_ORDER_MARK.decode()))
    chunks = scan_df.select(
        scanned_file_name(), F.expr("0L AS block"), text.alias("text")
    )
    if not chunked_files:
        return chunks
    return chunks.union(_read_ranges(record_ranges(spark, chunked_files, chunk_bytes)))


def record_ranges(
    spark: SparkSession, files: Sequence[FileInfo], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return record-aligned byte ranges, repartitioned across tasks.

    Splitting a file requires one pass over it.
    """
    ranges, num_partitions = _plan_byte_ranges(spark, files, chunk_bytes)
    if any(file.size_bytes > chunk_bytes for file in files):
        states = _map_ranges(
            ranges.repartition(num_partitions), _scan_quote_state, QUOTE_STATE_DDL
        )
        ranges = states.groupBy("path").applyInArrow(
            lambda group: _align_ranges_to_records(group), RANGE_DDL
        )
    return ranges.repartition(num_partitions)


def read_file_heads(
    spark: SparkSession, files: Sequence[FileInfo], size: int
) -> DataFrame:
    """Read only the first ``size`` bytes of each file, dropping any trailing partial record."""
    if is_reachable(files[0].path):
        rows = [(file.name, file.path, file.size_bytes, 0, size) for file in files]
        num_partitions = min(len(files), spark.sparkContext.defaultParallelism)
        head_ranges = create_metadata_df(spark, rows, RANGE_DDL).repartition(
            num_partitions
        )
        return _map_ranges(
            head_ranges, partial(_read_chunk, trim=whole_records), CHUNK_DDL
        )

    def read_head(file: FileInfo) -> tuple[str, int, str]:
        head = (
            SharedPath(spark, file.path).read_bytes(size).removeprefix(BYTE_ORDER_MARK)
        )
        return file.name, 0, whole_records(head).decode(errors="replace")

    return create_metadata_df(
        spark, run_concurrently(spark, read_head, files), CHUNK_DDL
    )


def whole_records(start: bytes) -> bytes:
    """Trim a file's leading bytes to the last record boundary, as the rest may be truncated."""
    unquoted_spans, prev_end = [], 0
    for field in QUOTED_FIELD.finditer(start, HEADER.match(start).end()):
        unquoted_spans.append((prev_end, field.start()))
        prev_end = field.end()
    for span in reversed([*unquoted_spans, (prev_end, len(start))]):
        if (line_end := max(start.rfind(b"\n", *span), start.rfind(b"\r", *span))) >= 0:
            return start[: line_end + 1]
    return b""


def _plan_byte_ranges(
    spark: SparkSession, files: Sequence[FileInfo], step: int
) -> tuple[DataFrame, int]:
    rows = [
        (file.name, file.path, file.size_bytes) for file in files if file.size_bytes
    ]
    ranges = (
        create_metadata_df(spark, rows, "file_path string, path string, size long")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(step)))
        )
        .withColumn("end", F.least(F.col("start") + step, "size"))
    )
    num_chunks = sum(file.size_bytes // step + 1 for file in files)
    return ranges, min(
        num_chunks,
        max(spark.sparkContext.defaultParallelism, num_chunks // CHUNKS_PER_TASK),
    )


def _map_ranges(ranges: DataFrame, read_fn: Callable, ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            location = DirectPath.of(row["path"])
            with location.system.open_input_file(location.path) as file:
                result = read_fn(file, row["start"], row["end"])
            yield pa.RecordBatch.from_pylist([row | result], schema)

    return ranges.mapInArrow(map_batches, ddl)


def _read_ranges(ranges: DataFrame) -> DataFrame:
    return _map_ranges(ranges, _read_chunk, CHUNK_DDL)


def _read_chunk(
    file: pa.NativeFile, start: int, end: int, trim: Callable = bytes
) -> dict:
    return {
        "block": start,
        "text": trim(_read_range_bytes(file, start, end)).decode(errors="replace"),
    }


def _read_range_bytes(file: pa.NativeFile, start: int, end: int) -> bytes:
    content = file.read_at(end - start, start)
    return content if start else content.removeprefix(BYTE_ORDER_MARK)


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        if line_end := LINE_END.search(file.read_at(LINE_SEARCH_BYTES, offset - 1)):
            return offset + line_end.start()
        offset += LINE_SEARCH_BYTES
    return min(offset, file.size())


def _scan_quote_state(file: pa.NativeFile, start: int, end: int) -> dict:
    """Return a range's final quote state, both if it starts a record and if it starts in quotes.

    ``closes`` indicates whether the range validly closes a continued quoted field, and is null if
    it has no candidate closing quote. ``cut`` is the end offset of the continued record, if known.
    """
    start = _find_next_line_start(file, start)
    end = _find_next_line_start(file, end)
    content = _read_range_bytes(file, start, end)
    header_end = 0 if start else HEADER.match(content).end()
    state = {
        "start": start,
        "ends_open": _find_unclosed_quote(content, header_end) < len(content),
    }
    closing_match = REST_OF_QUOTED_FIELD.match(content)
    if not closing_match:
        return state | {"ends_open_if_continued": True}
    open_quote = _find_unclosed_quote(content, closing_match.end())
    record_end = REST_OF_RECORD.match(content, closing_match.end()).end()
    return state | {
        "closes": closing_match[1] is not None,
        "cut": start + record_end if record_end < open_quote else None,
        "ends_open_if_continued": open_quote < len(content),
    }


def _find_unclosed_quote(content: bytes, start: int) -> int:
    """Return the offset of the quote left open at the end, or ``len(content)`` if there is none."""
    last = deque(QUOTED_FIELD.finditer(content, start), maxlen=1)
    return last[0].start() if last and last[0][1] is not None else len(content)


def _align_ranges_to_records(file_states: pa.Table) -> pa.Table:
    states = file_states.sort_by("end").to_pylist()
    # A stray quote with no valid closing quote does not continue a field into the next range.
    closes = False
    for state in reversed(states):
        closes = state["closes"] = (
            closes if state["closes"] is None else state["closes"]
        )
    split_offsets, in_quotes = [], False
    for state in states:
        is_continuation = in_quotes and state["closes"]
        split_offsets.append(state["cut" if is_continuation else "start"])
        in_quotes = state["ends_open_if_continued" if is_continuation else "ends_open"]
    bounds = sorted({*split_offsets, states[0]["size"]} - {None})
    metadata = {name: states[0][name] for name in ("file_path", "path", "size")}
    return pa.Table.from_pylist(
        [metadata | {"start": a, "end": b} for a, b in pairwise(bounds)]
    )
