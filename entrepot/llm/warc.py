"""Read and write web pages as dictionary-compressed ``.warc.zst`` archives.

Records are compressed individually, which allows random access but keeps the compressor from using
redundancy across records. A dictionary trained on a sample of records makes up for that.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entrepot.llm import warc_format
from entrepot.llm.corpus import sample_for_tuning, sanitize_text
from entrepot.scaling.keyed import MaterializedTable
from entrepot.sinks.parts import PartFormat, list_committed_parts, write_parts
from entrepot.storage.files import literal_path
from entrepot.storage.workspace import materialize_to_parquet

FILE_SUFFIX = ".warc.zst"
TARGET_FILE_BYTES = 32 << 20
COMPRESSION_LEVEL = 3

# The dictionary is trained on prefixes of about SAMPLE_RECORDS records, 32 MB at most.
DICTIONARY_BYTES = 110 << 10
SAMPLE_RECORDS = 2000
SAMPLE_RECORD_BYTES = 16 << 10

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7F]")

RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload_bytes long, payload binary, "
    "file string, offset long, length long"
)
RECORDS_PER_BATCH = 500


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``path``.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first row by id (nulls last) and URL becomes the
    response, and the rest, including exact duplicate rows, become revisits of it. A null URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. ``captured_at``
    defaults to the current time.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.unhex(F.sha1(payload)),
        F.octet_length(payload),
        payload,
    ).toDF("page_id", "url", "digest", "size", "payload")
    serialize = partial(_serialize_record, date=date, namespace=uuid.uuid4())
    payload_prefix = F.substring("payload", 1, SAMPLE_RECORD_BYTES)
    sample = (
        sample_for_tuning(captures, SAMPLE_RECORDS)
        .withColumn("payload", payload_prefix)
        .toArrow()
    )
    dictionary = _train_dictionary(
        [serialize(**capture) for capture in sample.to_pylist()]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> bytes:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, compression_dict, write_checksum=True
        )
        buffer = bytearray()
        if dictionary:
            dictionary_frame = zstandard.compress(dictionary)
            buffer += warc_format.build_skippable_frame(
                dictionary_frame, warc_format.DICTIONARY_MAGIC
            )
        for batch in batches:
            for capture in batch.to_pylist():
                buffer += compressor.compress(serialize(**capture))
            if len(buffer) >= target_file_bytes:
                break
        # All part files must end with the same trailer.
        return bytes(buffer + warc_format.build_skippable_frame(b"\n"))

    records = _deduplicate_payloads(captures, min_revisit_bytes)
    write_parts(records, path, PartFormat(FILE_SUFFIX, encode), replace=False)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records at ``path``, with their ``file``, offset and length.

    ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` describe the full payload. A revisit has
    no ``payload`` and references its response in ``refers_to_record``. Every stored payload is
    verified against its digest, and a corrupt file fails the job. Each task loads one file at a time.
    """
    if not list_committed_parts(spark, path, FILE_SUFFIX):
        raise FileNotFoundError(f"No archive at {path}")
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                rows = _read_file(file_path, memoryview(content.as_buffer()))
                while chunk := list(islice(rows, RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    files = spark.read.load(
        literal_path(path), "binaryFile", pathGlobFilter=f"*{FILE_SUFFIX}"
    )
    return files.select("path", "content").mapInArrow(decode, RECORDS_SCHEMA)


def index_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return the records without payloads, adding each revisit's original page id as ``refers_to``."""
    records = materialize_to_parquet(read_warc(spark, path).drop("payload"))
    responses = records.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to"
    )
    referenced_ids = records.select("refers_to_record").dropna().distinct()
    targets = MaterializedTable(responses.join(referenced_ids, "refers_to_record"))
    return targets.join_to(records, ["refers_to_record"], "left")


def _deduplicate_payloads(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace duplicate payloads with an ``original`` reference. Each task shuffles a payload once."""
    meets_min_size = F.col("size") >= min_revisit_bytes
    sort_keys = [F.isnull("page_id").alias("unnamed"), "page_id", "url"]
    responses = (
        captures.where(meets_min_size)
        .groupBy("digest", "size")
        .agg(F.min(F.struct(*sort_keys, "payload")).alias("first"))
        .select("digest", "size", "first.page_id", "first.url", "first.payload")
        .withColumn("revisitable", F.lit(True))
    )
    visits = materialize_to_parquet(
        captures.where(meets_min_size).select(
            "digest",
            "size",
            F.struct(*sort_keys, F.monotonically_increasing_id()).alias("visit"),
        )
    )
    originals = visits.groupBy("digest").agg(
        F.min("visit").alias("original"), F.count("*")
    )
    revisits = (
        MaterializedTable(
            originals.where(originals[2] > 1).select("digest", "original")
        )
        .join_to(visits, ["digest"])
        .where("visit != original")
        .select("digest", "size", "visit.page_id", "visit.url", "original")
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    if min_revisit_bytes > 0:
        records = records.unionByName(
            captures.where(~meets_min_size), allowMissingColumns=True
        )
    return records


def _serialize_record(
    page_id: int | None,
    url: str | None,
    digest: bytes,
    size: int,
    payload: bytes | None,
    date: str,
    namespace: uuid.UUID,
    revisitable: bool | None = None,
    original: dict | None = None,
) -> bytes:
    # Derive the response's record id from the digest, so revisits can reference it without a lookup.
    response_id = uuid.uuid5(namespace, digest.hex())
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{(response_id if revisitable else uuid.uuid4()).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{response_id.urn}>"
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    response = warc_format.serialize_message("HTTP/1.1 200 OK", headers, payload or b"")
    return warc_format.record(fields, response)


def _encode_target_uri(url: str | None) -> str:
    return UNSAFE_URL_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )


def _train_dictionary(records: list[bytes]) -> bytes | None:
    """Train a zstd dictionary, or return None if there are too few records (the format allows this)."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1000, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return None
    return dictionary.as_bytes()


def _read_file(file_path: str, content: memoryview) -> Iterator[dict]:
    try:
        for record in warc_format.read_records(content):
            if record.fields.get("warc-type") in ("response", "revisit"):
                yield {**_record_to_row(record), "file": file_path}
    except (ValueError, zstandard.ZstdError) as error:
        raise OSError(f"{file_path} is damaged: {error}") from error


def _record_to_row(record: warc_format.WarcRecord) -> dict:
    fields, (headers, payload) = record.fields, warc_format.parse_message(record.block)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        size = headers.get("content-length")
    else:
        expected_digest, size = digest, len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"The payload at byte {record.offset} does not match its digest"
            )
    page_id = fields.get("warc-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size and int(size),
        "payload": payload,
        "offset": record.offset,
        "length": record.length,
    }
