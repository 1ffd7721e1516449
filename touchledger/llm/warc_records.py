"""Encode and decode WARC 1.1 records (ISO 28500), each an independently readable gzip member."""

import base64
import re
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

from touchledger.errors import InputError

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32, the conventional format in WARC files."""
    return base64.b32encode(digest).decode()


@dataclass(frozen=True)
class Capture:
    """The identifying fields of a record: page ID, URL and base32 SHA-1 payload digest."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        """A deterministic record ID, so that a revisit can reference the original response."""
        name = f"{self.page_id} {self.digest} {self.url}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    @property
    def target(self) -> str | None:
        """The URL with spaces and control characters percent-encoded for use in a header."""
        return self.url and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), self.url)


def _encode_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def encode_record(
    capture: Capture, payload: bytes, original: Capture | None, date: str, level: int
) -> bytes:
    """Encode a response record, or a revisit if the payload's ``original`` capture is given."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{capture.digest}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def decode_record(member: bytes | memoryview) -> dict[str, object]:
    """Decode a record's fields and payload. Raise :class:`InputError` if it is corrupt."""
    try:
        header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    except zlib.error as error:
        raise InputError(f"a WARC record can't be unpacked: {error}") from error
    fields = _parse_headers(header)
    length = int(fields.get("content-length", 0))
    if not header.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise InputError("a WARC record doesn't end where its header says")
    http_headers, _, payload = body[:length].partition(_BLANK_LINE)
    is_revisit = fields["warc-type"] == "revisit"
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload_bytes": (
            int(_parse_headers(http_headers)["content-length"])
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }
