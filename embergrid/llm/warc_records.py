"""Encode and decode WARC/1.1 (ISO 28500) records for web pages, with one gzip member per record."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
NO_URL = "about:blank"

# The standard WARC-Profile URI for a revisit with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_READ_BYTES = 8 << 10


class Capture(NamedTuple):
    """Metadata for a page fetch: page id, URL and UTC timestamp in the format 2024-01-31T12:00:00Z."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for use in a header."""
        return quote(self.url, _URI_PUNCTUATION) if self.url else NO_URL

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id that is stable across task retries."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.uri} {self.date} {digest}').urn}>"


class Record(NamedTuple):
    """A record read from an archive. Revisits include the payload size and digest, but not the payload itself."""

    url: str
    date: str
    page_id: int | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    offset: int
    length: int
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> bytes:
    """Encode a response record or, if `original` is given, a revisit that refers to it and has only HTTP headers."""
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": original.date,
            "Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, _GZIP_WBITS
    )


def decode_records(archive: bytes | memoryview) -> Iterator[Record]:
    """Yield an archive's response and revisit records. Raises ValueError on truncation or a digest mismatch."""
    for offset, length, member in _iter_gzip_members(memoryview(archive)):
        fields, body = _split_headers(member)
        record_type = fields.get("warc-type")
        if record_type not in (RESPONSE, REVISIT):
            continue
        http_headers, payload = _split_headers(body[: int(fields["content-length"])])
        algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        if record_type == REVISIT:
            size = int(http_headers.get("content-length", 0))
            digest = expected_digest
            payload = None
        else:
            size = len(payload)
            digest = payload_digest(payload)
            if algorithm == "sha1" and digest != expected_digest:
                raise ValueError(
                    f"the record at byte {offset} does not match its digest"
                )
        page_id, refers_to = (
            int(fields[key]) if key in fields else None
            for key in ("page-id", "refers-to-page-id")
        )
        url = fields["warc-target-uri"]
        date = fields["warc-date"]
        yield Record(
            url,
            date,
            page_id,
            record_type,
            size,
            digest,
            refers_to,
            offset,
            length,
            payload,
        )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    position = 0
    while position < len(archive):
        start = position
        parts = []
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if position == len(archive):
                raise ValueError(f"the record at byte {start} is cut off")
            chunk = archive[position : position + _READ_BYTES]
            parts.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
        yield start, position - start, b"".join(parts)
