"""Read and write Zstandard-compressed WARC 1.1 records, following the IIPC specifications.

An archive starts with a skippable frame containing the compression dictionary. Each record is
compressed as a separate frame, which allows random access by offset.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import zstandard

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
READ_BYTES = 2**14

_FRAME_HEADER = "<II"
_HEADER_TERMINATOR = b"\r\n\r\n"
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_DEFAULT_URI = "about:blank"


def record_id(page_id: int, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}@{date}')}>"


def build_page_record(page: Mapping, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record if ``refers_to`` is set."""
    payload = page["payload"]
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_header}Content-Length: {len(payload)}".encode() + _HEADER_TERMINATOR
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(page["page_id"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": page["page_id"],
    }
    if page.get("refers_to") is None:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(page["refers_to"], date),
            "WARC-Refers-To-Target-URI": _encode_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def parse_record(record: bytes) -> dict:
    """Parse a record created by :func:`build_page_record`. Revisit records have no payload."""
    header, _, body = record.partition(_HEADER_TERMINATOR)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    length = int(fields["Content-Length"])
    if body[length:] != _HEADER_TERMINATOR:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its stated length"
        )
    is_response = fields["WARC-Type"] == "response"
    return {
        "page_id": int(fields["Page-ID"]),
        "url": (
            None
            if fields["WARC-Target-URI"] == _DEFAULT_URI
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "stated_digest": base64.b32decode(
            fields["WARC-Payload-Digest"][len("sha1:") :]
        ).hex(),
        "payload": (
            body[:length].partition(_HEADER_TERMINATOR)[2] if is_response else None
        ),
    }


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the archive's leading skippable frame, which contains the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(_FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
    )


def read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict:
    """Read the compression dictionary from the archive's first frame."""
    magic, size = struct.unpack(
        _FRAME_HEADER, archive.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    return zstandard.ZstdCompressionDict(zstandard.decompress(archive.read(size)))


def read_records(archive: BinaryIO) -> Iterator[bytes]:
    """Yield each decompressed record, raising an error if one is corrupt or truncated."""
    decompressor = zstandard.ZstdDecompressor(read_dictionary(archive))
    buffer = b""
    while buffer := buffer or archive.read(READ_BYTES):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := archive.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            chunks.append(frame.decompress(buffer))
        buffer = frame.unused_data
        yield b"".join(chunks)


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_PRINTABLE) if url else _DEFAULT_URI
