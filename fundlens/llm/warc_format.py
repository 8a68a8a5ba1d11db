"""Encode and decode WARC 1.1 records (ISO 28500) in Zstandard frames (RFC 8878); see ``warc``.

An archive may start with a skippable frame that holds a compression dictionary, itself possibly
compressed. Each subsequent frame is either one record or a skippable frame, which is ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic numbers, in on-disk byte order.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_FRAME_PATTERN = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")

_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_WITH_TARGET_URI = (
    "request",
    "response",
    "resource",
    "revisit",
    "conversion",
    "continuation",
)
_HEADER_PATTERN = re.compile(r"([!#-'*+.^-`|~0-9A-Za-z-]+):[ \t]*([^\r\n]*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 64 * 1024
_MAX_DICTIONARY_BYTES = 64 * 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when archive data is malformed."""


def read_dictionary(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor for the archive, using its leading dictionary frame if present."""
    stream.seek(0)
    if stream.read(4) != _DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor()
    size = _number(_read_exactly(stream, 4))
    if size > _MAX_DICTIONARY_BYTES:
        raise CorruptArchiveError(f"a dictionary of {size} bytes")
    content = _read_exactly(stream, size)
    if content.startswith(_FRAME_MAGIC):
        content = decompress(
            zstandard.ZstdDecompressor(), content, _MAX_DICTIONARY_BYTES
        )
    try:
        return zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(content)
        )
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(f"an unusable dictionary: {error}") from error


def iter_frames(stream: BinaryIO, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each record frame between two frame boundaries.

    Frames are delimited by block headers alone, so corrupt content in one does not affect others.
    """
    stream.seek(start)
    while (offset := stream.tell()) < end:
        magic = _read_exactly(stream, 4)
        if _SKIPPABLE_FRAME_PATTERN.fullmatch(magic):
            next_offset = offset + 8 + _number(_read_exactly(stream, 4))
            if next_offset > end:
                raise CorruptArchiveError("the file ends inside a frame")
            stream.seek(next_offset)
            continue
        if magic != _FRAME_MAGIC:
            raise CorruptArchiveError(f"no Zstandard frame starts at byte {offset}")
        header = magic + _read_exactly(stream, 1)
        parts = [header, _read_exactly(stream, zstandard.frame_header_size(header) - 5)]
        is_last = False
        while not is_last:
            block_header = _read_exactly(stream, 3)
            is_last = block_header[0] & 1
            is_rle = block_header[0] >> 1 & 3 == 1
            parts += [
                block_header,
                _read_exactly(stream, 1 if is_rle else _number(block_header) >> 3),
            ]
        has_checksum = header[4] & 4
        yield offset, b"".join(
            [*parts, _read_exactly(stream, 4 if has_checksum else 0)]
        )


def decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    """Decompress a frame, raising ``CorruptArchiveError`` if the output exceeds ``limit`` bytes."""
    chunks, size = [], 0
    try:
        for chunk in decompressor.read_to_iter(frame):
            size += len(chunk)
            if size > limit:
                raise CorruptArchiveError(f"a frame holds more than {limit} bytes")
            chunks.append(chunk)
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(str(error)) from error
    return b"".join(chunks)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Validate a record and return its headers (lowercase keys), HTTP head (if any) and payload."""
    head, _, rest = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError(f"an unknown version line {version[:40]!r}")
    headers = {}
    for line in lines:
        if not (header := _HEADER_PATTERN.fullmatch(line)):
            raise CorruptArchiveError(f"a malformed header {line[:40]!r}")
        name = header[1].lower()
        value = header[2].rstrip(" \t")
        if name in headers and name in _REQUIRED_HEADERS:
            raise CorruptArchiveError(f"a repeated header {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value

    needs_target = headers.get("warc-type") in _TYPES_WITH_TARGET_URI
    for name in (*_REQUIRED_HEADERS, *["warc-target-uri"] * needs_target):
        if not headers.get(name):
            raise CorruptArchiveError(f"a missing header {name}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError(f"a malformed date {headers['warc-date'][:40]!r}")
    if not rest.endswith(_BLANK_LINE):
        raise CorruptArchiveError("a record that does not end with a blank line")
    block = rest[: -len(_BLANK_LINE)]
    content_length = headers["content-length"]
    if content_length.lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptArchiveError(
            f"a block of {len(block)} bytes with a length of {content_length[:40]}"
        )

    http_head, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    _check_digest(headers.get("warc-block-digest", ""), block)
    is_partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if not (
        is_partial
        or headers["warc-type"] == "revisit"
        or b"chunked" in http_head.lower()
    ):
        _check_digest(headers.get("warc-payload-digest", ""), payload)
    return headers, http_head, payload


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting headers set to None and adding ``Content-Length``."""
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    head = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}"
    return b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])


def start_archive(
    stream: BinaryIO, samples: Sequence[bytes]
) -> zstandard.ZstdCompressor:
    """Train and write a dictionary if there are enough samples, then return a compressor."""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=512, d=8
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True)
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(_DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(content)) + content)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def _check_digest(expected_digest: str, content: bytes) -> None:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != _base32(digest):
            raise CorruptArchiveError(
                f"content that does not match its {algorithm} digest"
            )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise CorruptArchiveError("the file ends inside a frame")
    return content


def _number(content: bytes) -> int:
    return int.from_bytes(content, "little")
