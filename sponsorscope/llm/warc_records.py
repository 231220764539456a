"""Encode and read WARC records (ISO 28500), stored as one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class WarcRecord(NamedTuple):
    """A parsed record and its gzip member's location. Header names are lowercased. ``error`` is set if invalid."""

    offset: int
    stored_bytes: int
    headers: dict[str, str]
    http_headers: str | None
    payload: bytes | None
    error: str | None


def labeled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def decode_digest(digest: str) -> tuple[str, bytes]:
    """Parse an ``algorithm:value`` digest with a hex or base32 value. Raise ValueError if it is malformed."""
    algorithm, _, value = digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    digest_size = hashlib.new(algorithm).digest_size
    if not digest_size:
        raise ValueError(f"{algorithm} has no fixed length")
    value = value.rstrip("=")
    if len(value) == 2 * digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 4) -> bytes:
    """Encode a WARC record as one gzip member, omitting null headers and escaping line breaks in the rest."""
    fields = {
        **headers,
        "WARC-Block-Digest": labeled_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
        ]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Read an archive sequentially, holding one record in memory at a time.

    Corrupt data does not stop the reader. Bytes that fail to decompress are yielded as one error
    record, and the scan for the next gzip member starts one byte after that record's offset.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        input_bytes = 0
        try:
            while not decompressor.eof:
                chunk, pending = pending or stream.read(_READ_BYTES), b""
                if not chunk:
                    raise zlib.error("the archive ends within it")
                input_bytes += len(chunk)
                parts.append(decompressor.decompress(chunk))
        except zlib.error as exc:
            stored_bytes = _seek_member(stream, offset + 1) - offset
            yield WarcRecord(
                offset, stored_bytes, {}, None, None, f"broken gzip member: {exc}"
            )
        else:
            pending = decompressor.unused_data
            stored_bytes = input_bytes - len(pending)
            yield WarcRecord(offset, stored_bytes, *_parse_record(b"".join(parts)))
        offset += stored_bytes


def _seek_member(stream: BinaryIO, position: int) -> int:
    """Seek to the next gzip magic number, or to EOF if there is none, and return the new offset."""
    stream.seek(position)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        position += len(chunk)
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return stream.seek(position - len(buffer) + magic_index)
    return position


def _parse_record(
    member: bytes,
) -> tuple[dict[str, str], str | None, bytes | None, str | None]:
    raw_headers, _, body = member.partition(_BLANK_LINE)
    version, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        return {}, None, None, "not a WARC record"
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }

    raw_length = headers.get("content-length", "")
    length = (
        int(raw_length) if raw_length.isdecimal() and len(raw_length) < 20 else None
    )
    if length is None or body[length:] != _BLANK_LINE:
        return headers, None, None, "Content-Length does not frame the record"
    block = payload = body[:length]
    http_headers = None
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")

    error = _digest_error(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if (
        headers.get("warc-type") != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        error = error or _digest_error(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload, error


def _digest_error(headers: dict[str, str], header_name: str, data: bytes) -> str | None:
    if header_name not in headers:
        return None
    try:
        algorithm, expected = decode_digest(headers[header_name])
    except ValueError:
        return f"{header_name} is unreadable"
    return (
        None
        if hashlib.new(algorithm, data).digest() == expected
        else f"{header_name} does not match"
    )
