"""Serialize and parse WARC/1.1 records, and build canonical URL sort keys."""

import base64
import hashlib
import re
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

UNKNOWN_URL = "urn:x-unknown:"
# Standard WARC 1.1 profile for revisit records with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record. A response contains its payload; a revisit references the original page instead."""

    record_type: str
    page: Page
    payload_digest: str
    payload: bytes | None
    original: Page | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, following web archive convention."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def url_key(url: str | None) -> str:
    """Return a SURT-style key that sorts a domain's pages together: ``org,example,blog)/path?a=1&b=2``.

    Canonicalization lowercases the URL, sorts its query parameters, and drops the scheme, user info,
    ``www``, default port and fragment. Input that is not a URL with a host is only encoded and lowercased.
    """
    target_uri = _encode_target_uri(url).lower()
    if not (url_match := _URL_PATTERN.fullmatch(target_uri)):
        return target_uri
    scheme, host, port, path, query = url_match.groups()
    key = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    if port and port != _DEFAULT_PORTS.get(scheme):
        key += f":{port}"
    return f"{key}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def format_record(
    page: Page, payload: bytes, digest: str, date: str, original: Page | None
) -> bytes:
    """Serialize a page as a response record, or as a revisit if ``original`` already stores the payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original.url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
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
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> Record:
    """Parse one complete WARC record. Raises ``ValueError`` on invalid framing or a payload digest mismatch."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("Not a whole WARC record.")
    page = _parse_page(fields, "WARC")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        return Record(
            "revisit", page, digest, None, _parse_page(fields, "WARC-Refers-To")
        )
    payload = body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : -len(_BLANK_LINE)]
    if payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of page {page.page_id} does not have its recorded digest."
        )
    return Record("response", page, digest, payload, None)


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode the URL to printable ASCII without spaces, so it is safe in headers and index lines."""
    return quote(url, safe=string.punctuation) if url else UNKNOWN_URL


def _parse_page(fields: dict[str, str], prefix: str) -> Page:
    page_id = fields.get(f"{prefix}-Page-ID")
    url = fields[f"{prefix}-Target-URI"]
    return Page(
        None if page_id is None else int(page_id), None if url == UNKNOWN_URL else url
    )


def _make_record_id(page: Page, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference its original without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_target_uri(page.url)} {page.page_id} {date} {digest}').urn}>"
