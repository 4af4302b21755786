"""Encode and parse WARC records (ISO 28500). Content blocks are read lazily and can be skipped."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, ML, whose eight bytes hold the member's remaining length.
# Other readers ignore the field; this one uses it to skip a record without decompressing it.
SIZED_MEMBER_HEADER = (
    GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00" + b"ML\x08\x00"
)
PEEK_BYTES = 512
RAW_DEFLATE = -zlib.MAX_WBITS

# Headers keyed by lowercase name, and a block reader that is valid until the iterator advances.
Record = tuple[dict[str, str], Callable[[], bytes]]


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, percent-encoding line breaks in header values."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join(
        [VERSION, b"\r\n", header_text.encode(), BLANK_LINE, block, BLANK_LINE]
    )


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member that stores its length in the header."""
    body = zlib.compress(record, level, RAW_DEFLATE)
    body += struct.pack("<II", zlib.crc32(record), len(record) % 2**32)
    return SIZED_MEMBER_HEADER + struct.pack("<Q", len(body)) + body


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield records from a plain or gzipped file, raising on corrupt data instead of skipping it."""
    size = file.seek(0, io.SEEK_END)
    position = file.seek(0)
    while (prefix := file.read(len(SIZED_MEMBER_HEADER))) == SIZED_MEMBER_HEADER:
        position = int.from_bytes(file.read(8), "little") + file.tell()
        if position > size:
            raise ValueError("The archive ends inside a record.")
        yield _read_sized_member(file, position)
        file.seek(position)
    file.seek(position)
    yield from _read_stream_records(
        gzip.GzipFile(fileobj=file) if prefix.startswith(GZIP_MAGIC) else file
    )


def extract_http_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the raw body if the block is an HTTP message, otherwise the whole block."""
    if headers.get("content-type", "").startswith("application/http"):
        return block.partition(BLANK_LINE)[2]
    return block


def _parse_headers(head: bytes) -> dict[str, str]:
    version, *lines = head.decode(errors="replace").rstrip("\r\n").split("\n")
    headers, name = {}, ""
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            headers[name] += " " + line.strip(" \t\r")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t\r")
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdigit()
    ):
        raise ValueError(f"Not the start of a WARC record: {head[:40]!r}")
    return headers


def _read_stream_records(stream: BinaryIO) -> Iterator[Record]:
    while head := stream.readline():
        if not head.strip():
            continue
        while (line := stream.readline()).strip():
            head += line
        headers = _parse_headers(head)
        length = int(headers["content-length"])
        end = stream.tell() + length
        yield headers, partial(stream.read, length)
        stream.seek(end)
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError("A record is not as long as its header says.")


def _read_sized_member(file: BinaryIO, end: int) -> Record:
    decompressor, prefix = zlib.decompressobj(RAW_DEFLATE), b""
    compressed_end = end - 8
    while BLANK_LINE not in prefix and file.tell() < compressed_end:
        prefix += decompressor.decompress(
            file.read(min(PEEK_BYTES, compressed_end - file.tell()))
        )
    head = prefix.partition(BLANK_LINE)[0]

    def read_block() -> bytes:
        record = prefix + decompressor.decompress(
            file.read(compressed_end - file.tell())
        )
        if zlib.crc32(record) != int.from_bytes(file.read(4), "little"):
            raise ValueError("A record doesn't match its checksum.")
        return record[len(head) + len(BLANK_LINE) : -len(BLANK_LINE)]

    return _parse_headers(head), read_block
