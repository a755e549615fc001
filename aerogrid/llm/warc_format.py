"""Encode and decode Zstandard-compressed WARC 1.1 archives. Runs on executors.

An archive may start with a skippable frame containing an optionally compressed dictionary.
Each record follows in its own frame.
"""

import hashlib
import io
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the first of the 16 skippable frame types, and the skippable
# frame type that holds a WARC dictionary.
_FRAME = zstandard.FRAME_HEADER
_SKIPPABLE = 0x184D2A50
_DICTIONARY = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 64 << 10
_TRAINING_RECORDS = 256
_TRAINING_BYTES = 8 << 10
_READ_BYTES = 16 << 10


class WarcRecord(NamedTuple):
    """A parsed record at ``offset`` in the file, or the ``error`` encountered while reading it."""

    offset: int
    headers: Mapping[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize the non-null ``headers``, a Content-Length header and ``block`` as a record."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(
        [_SUPPORTED_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def encode_archive(records: Sequence[bytes], level: int = 3) -> Iterator[bytes]:
    """Yield the archive frames for ``records``, using a dictionary trained on a sample of them."""
    step = -(-len(records) // _TRAINING_RECORDS)
    samples = [record[:_TRAINING_BYTES] for record in records[::step]]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=1024, d=8, f=16
        )
    except zstandard.ZstdError:
        # Too few records to train on; use their bytes as a raw-content dictionary.
        dictionary = zstandard.ZstdCompressionDict(
            b"".join(samples)[:_DICTIONARY_BYTES]
        )
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    yield struct.pack(
        _SKIPPABLE_HEADER, _DICTIONARY, len(compressed_dict)
    ) + compressed_dict
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    yield from map(compressor.compress, records)


def decode_archive(file: BinaryIO) -> Iterator[WarcRecord]:
    """Stream records from a seekable file, keeping one in memory at a time.

    A corrupt frame yields one error record, and reading resumes at the next frame found.
    """
    decompressor = zstandard.ZstdDecompressor()
    while header := file.read(_SKIPPABLE_HEADER_BYTES):
        offset = file.tell() - len(header)
        magic, size = struct.unpack(
            _SKIPPABLE_HEADER, header.ljust(_SKIPPABLE_HEADER_BYTES)
        )
        try:
            if magic == _DICTIONARY:
                decompressor = zstandard.ZstdDecompressor(_read_dictionary(file, size))
            elif magic & ~0xF == _SKIPPABLE:
                file.seek(min(offset + len(header) + size, file.seek(0, io.SEEK_END)))
            else:
                file.seek(offset)
                yield _parse_record(offset, _read_frame(file, decompressor))
        except (zstandard.ZstdError, EOFError) as exc:
            yield WarcRecord(
                offset, error="truncated" if isinstance(exc, EOFError) else "bad_frame"
            )
            _seek_frame(file, offset + 1 + (len(header) if magic == _DICTIONARY else 0))


def _read_dictionary(file: BinaryIO, size: int) -> zstandard.ZstdCompressionDict:
    start = file.tell()
    if start + size > file.seek(0, io.SEEK_END):
        raise EOFError
    file.seek(start)
    content = file.read(size)
    if content.startswith(_FRAME):
        content = _read_frame(io.BytesIO(content), zstandard.ZstdDecompressor())
    return zstandard.ZstdCompressionDict(content)


def _read_frame(file: BinaryIO, decompressor: zstandard.ZstdDecompressor) -> bytes:
    decoder, chunks = decompressor.decompressobj(), []
    while not decoder.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise EOFError
        chunks.append(decoder.decompress(compressed))
    file.seek(-len(decoder.unused_data), io.SEEK_CUR)
    return b"".join(chunks)


def _seek_frame(file: BinaryIO, start: int) -> None:
    """Seek to the first frame at or after ``start``, or to EOF if there is none."""
    file.seek(min(start, file.seek(0, io.SEEK_END)))
    while len(chunk := file.read(_READ_BYTES)) >= len(_FRAME):
        if (frame_pos := chunk.find(_FRAME)) >= 0:
            file.seek(frame_pos - len(chunk), io.SEEK_CUR)
            return
        file.seek(1 - len(_FRAME), io.SEEK_CUR)


def _parse_record(offset: int, record: bytes) -> WarcRecord:
    raw_header, _, body = record.partition(_BLANK_LINE)
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in _SUPPORTED_VERSIONS or not all(":" in line for line in lines):
        return WarcRecord(offset, error="bad_header")
    fields = (line.split(":", 1) for line in lines)
    headers = {name.strip().lower(): value.strip() for name, value in fields}
    if not all(map(headers.get, _REQUIRED_HEADERS)):
        return WarcRecord(offset, headers, error="missing_header")
    block = body.removesuffix(_BLANK_LINE)
    declared_length = headers["content-length"].lstrip("0") or "0"
    if not body.endswith(_BLANK_LINE) or declared_length != str(len(block)):
        return WarcRecord(offset, headers, error="bad_length")

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    digest_inputs = {"warc-block-digest": block}
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        digest_inputs["warc-payload-digest"] = payload
    if not all(
        _matches_digest(data, headers.get(name, ""))
        for name, data in digest_inputs.items()
    ):
        return WarcRecord(offset, headers, error="bad_digest")
    return WarcRecord(offset, headers, payload)


def _matches_digest(data: bytes, digest_header: str) -> bool:
    """Return True if the hex or Base32 digest matches ``data`` or cannot be verified."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    return expected == digest.hex() or expected.rstrip("=") == _base32(digest)


def _base32(digest: bytes) -> str:
    return b32encode(digest).decode().lower().rstrip("=")
