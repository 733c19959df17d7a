"""Serialize and parse WARC 1.1 records in the IIPC Zstandard compression format.

A file starts with a skippable frame containing the dictionary. Each record follows in its own
frame, so reading it requires only its offset and the start of the file.
"""

import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import zstandard

# A skippable frame header is one of sixteen magic numbers followed by the content length.
FRAME_HEADER, FRAME_HEADER_BYTES = "<II", 8
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

WARC_VERSION = "WARC/1.1"
HEADER_TERMINATOR = b"\r\n\r\n"
READ_CHUNK_BYTES = 8 << 10


@dataclass(frozen=True)
class WarcRecord:
    """A record's header fields (with lowercase names), content block, and frame offset and length."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def serialize_message(
    start_line: str, fields: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a WARC or HTTP message, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + HEADER_TERMINATOR + body


def parse_message(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its header fields (with lowercase names) and body."""
    header, _, body = content.partition(HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed WARC record."""
    return (
        serialize_message(WARC_VERSION, {**fields, "Content-Length": len(block)}, block)
        + HEADER_TERMINATOR
    )


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    """Build a skippable frame, which decompressors ignore."""
    return struct.pack(FRAME_HEADER, magic, len(content)) + content


def read_records(archive: memoryview) -> Iterator[WarcRecord]:
    """Yield the records in a file. Raises ValueError or ZstdError if the file is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        if offset + FRAME_HEADER_BYTES > len(archive):
            raise ValueError(f"The file ends within the frame at byte {offset}")
        magic, size = struct.unpack_from(FRAME_HEADER, archive, offset)
        if magic in SKIPPABLE_MAGICS:
            offset += FRAME_HEADER_BYTES + size
            if magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(archive[offset - size : offset])
            continue
        content, length = _read_frame(decompressor, archive[offset:])
        fields, body = parse_message(content)
        block_length = int(fields.get("content-length", -1))
        if not content.startswith(b"WARC/") or body[block_length:] != HEADER_TERMINATOR:
            raise ValueError(f"The frame at byte {offset} is not one whole record")
        yield WarcRecord(fields, body[:block_length], offset, length)
        offset += length


def _create_decompressor(dictionary: memoryview) -> zstandard.ZstdDecompressor:
    content = bytes(dictionary)
    if content.startswith(zstandard.FRAME_HEADER):
        content, _ = _read_frame(zstandard.ZstdDecompressor(), dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview
) -> tuple[bytes, int]:
    stream, chunks = decompressor.decompressobj(), []
    for start in range(0, len(data), READ_CHUNK_BYTES):
        chunks.append(stream.decompress(data[start : start + READ_CHUNK_BYTES]))
        if stream.eof:
            return b"".join(chunks), min(start + READ_CHUNK_BYTES, len(data)) - len(
                stream.unused_data
            )
    raise ValueError("The file ends within a frame")
