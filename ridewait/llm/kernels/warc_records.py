"""Serialize and parse individual WARC records (ISO 28500), versions 1.0 and 1.1."""

import base64
import hashlib
import re
from datetime import datetime
from typing import NamedTuple

from ridewait.llm.kernels.zstd_frames import ArchiveError

_TERMINATOR = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
# Header fields required on every record, plus those required for specific record types.
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A validated WARC record. Field names are lowercase, and revisit records have no payload."""

    fields: dict[str, str]
    payload: bytes | None
    payload_digest: str | None


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that web archives use to identify a payload."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``fields`` that are None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _TERMINATOR, block, _TERMINATOR])


def parse_record(content: bytes) -> Record:
    """Parse ``content`` as exactly one record. Raises ArchiveError on the first failed check."""
    header, separator, rest = content.partition(_TERMINATOR)
    if not separator:
        raise ArchiveError("header: it has no end")
    fields = _parse_fields(header)
    block = rest[: -len(_TERMINATOR)]
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise ArchiveError(
            f"length: {fields['content-length'][:20]} declared, {len(block)} found"
        )
    if not rest.endswith(_TERMINATOR):
        raise ArchiveError("length: two line ends must follow the block")
    _check_digest(fields.get("warc-block-digest"), block, "block")

    declared_digest = fields.get("warc-payload-digest", "")
    if fields["warc-type"] == "revisit":
        return Record(
            fields,
            None,
            declared_digest[5:] if declared_digest.startswith("sha1:") else None,
        )
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block[_END_OF_HTTP_HEADERS.search(block).end() :] if is_http else block
    digest = sha1_base32(payload)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if declared_digest != f"sha1:{digest}" and not is_partial:
        _check_digest(declared_digest, payload, "payload")
    return Record(fields, payload, digest)


def _parse_fields(header: bytes) -> dict[str, str]:
    try:
        version, *lines = _FOLDED_LINE.sub(" ", header.decode()).split("\r\n")
    except UnicodeDecodeError:
        raise ArchiveError("header: it is not UTF-8") from None
    if version not in _VERSIONS:
        raise ArchiveError(f"header: unknown version {version[:20]!r}")
    matches = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise ArchiveError("header: a line is not a named field")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}

    for name in (
        *_REQUIRED_FIELDS,
        *_REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    ):
        if not fields.get(name):
            raise ArchiveError(f"header: {name} is missing")
    try:
        datetime.fromisoformat(fields["warc-date"])
    except ValueError:
        raise ArchiveError("header: warc-date is not a date") from None
    return fields


def _check_digest(declared_digest: str | None, content: bytes, label: str) -> None:
    """Verify a Base32 or hex digest. Missing digests and unsupported algorithms are skipped."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        encodings = digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")
        if value.rstrip("=") not in encodings:
            raise ArchiveError(f"digest: that of the {label} differs")
