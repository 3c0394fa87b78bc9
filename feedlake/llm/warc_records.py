"""Serialize, parse and validate individual WARC 1.1 records (ISO 28500)."""

import hashlib
import re
from base64 import b32decode, b32encode
from collections.abc import Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *(\d{1,18})", re.IGNORECASE)


class Record(NamedTuple):
    """A record with lowercase header names. A revisit reports the original's size and digest."""

    headers: dict[str, str]
    payload: bytes
    payload_bytes: int | None
    payload_digest: str | None


def compute_labelled_digest(data: bytes) -> str:
    """Return the digest of `data` in WARC header format, `sha1:<base32>`."""
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def build_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the length and digest headers for `block`."""
    computed = {
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in {**headers, **computed}.items()]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode()).split("\r\n")
    if version not in _VERSIONS:
        raise ValueError("no WARC version line")
    if not all(":" in line for line in lines):
        raise ValueError("a header line has no colon")
    fields = (line.split(":", 1) for line in lines)
    headers = {name.lower(): value.strip() for name, value in fields}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise ValueError(f"missing header {missing[0]}")
    return headers


def _parse_declared_sha1(headers: Mapping[str, str], name: str) -> str | None:
    """Return a header's hex or base32 SHA-1 as hex, or None for other algorithms."""
    algorithm, _, value = headers.get(name, "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else b32decode(value, casefold=True).hex()


def _verify_sha1(headers: Mapping[str, str], name: str, data: bytes) -> str:
    digest = hashlib.sha1(data).hexdigest()
    if _parse_declared_sha1(headers, name) not in (None, digest):
        raise ValueError(f"{name} does not match")
    return digest


def parse_record(data: bytes) -> Record:
    """Parse exactly one record. Raise ValueError on invalid headers, length or digests."""
    raw_headers, _, body = data.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = body.removesuffix(BLANK_LINE)
    length = headers["content-length"]
    if not (
        body.endswith(BLANK_LINE) and length.isdecimal() and int(length) == len(block)
    ):
        raise ValueError("content-length does not match")
    _verify_sha1(headers, "warc-block-digest", block)

    http_headers, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_headers, _, payload = block.partition(BLANK_LINE)
    if headers["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        digest = _parse_declared_sha1(headers, "warc-payload-digest")
        return Record(headers, payload, length_match and int(length_match[1]), digest)
    digest = _verify_sha1(headers, "warc-payload-digest", payload)
    return Record(headers, payload, len(payload), digest)
