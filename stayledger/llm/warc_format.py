"""WARC 1.1 record serialization and Zstandard archive framing: a dictionary followed by one frame per record."""

import struct
from collections.abc import Iterator
from string import punctuation
from typing import Any
from urllib.parse import quote

import zstandard

# Magic numbers of skippable frames: one for the archive's dictionary, and one for padding that readers ignore.
DICTIONARY_MAGIC = 0x184D2A5D
PADDING_MAGIC = 0x184D2A50
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SKIPPABLE_HEADER = struct.Struct("<II")
_MAX_FRAME_HEADER_BYTES = 18
_RUN_LENGTH_BLOCK = 1
_BLANK_LINE = b"\r\n\r\n"


def serialize_record(record: dict[str, Any]) -> bytes:
    """Serialize a response with its payload, or a revisit with only the HTTP header and a reference to the response."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % record["payload_bytes"]
    )
    block += _BLANK_LINE + (record["payload"] or b"")
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": quote(record["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if record["record_type"] == "revisit" else None,
        "WARC-Refers-To": record["original_record_id"],
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> dict[str, Any]:
    """Parse a WARC record into its fields. Only response records have a ``payload``."""
    header, _, rest = data.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    block = rest[: int(fields["content-length"])]
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "original_record_id": fields.get("warc-refers-to"),
        "payload": (
            block.partition(_BLANK_LINE)[2]
            if fields["warc-type"] == "response"
            else None
        ),
    }


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    """Build a frame that Zstandard decoders skip."""
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def read_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and content of each record. A corrupt frame raises a checksum error."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = _SKIPPABLE_HEADER.unpack_from(archive, offset)
        if magic & ~0xF == PADDING_MAGIC:
            end = offset + _SKIPPABLE_HEADER.size + size
            if magic == DICTIONARY_MAGIC:
                content = bytes(archive[end - size : end])
                dictionary = (
                    zstandard.decompress(content)
                    if content.startswith(zstandard.FRAME_HEADER)
                    else content
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        else:
            end = _find_frame_end(archive, offset)
            yield offset, end - offset, decompressor.decompress(archive[offset:end])
        offset = end


def _find_frame_end(archive: memoryview, offset: int) -> int:
    """Find a frame's end offset by scanning its block headers, since the frame header omits the compressed size."""
    header = archive[offset : offset + _MAX_FRAME_HEADER_BYTES]
    offset = offset + zstandard.frame_header_size(header)
    is_last = False
    while not is_last and offset < len(archive):
        block_header = int.from_bytes(archive[offset : offset + 3], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        offset += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
    return offset + 4 * zstandard.get_frame_parameters(header).has_checksum
