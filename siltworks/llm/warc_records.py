"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = "WARC/1.1"
HTTP_STATUS = "HTTP/1.1 200 OK"
BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 4


def record_id(*parts: object) -> str:
    """Return a deterministic record ID derived from `parts`."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def encode_header_uri(url: str | None) -> str:
    """Percent-encode characters that are not allowed in a header. A missing URL becomes `about:blank`."""
    return quote(url or "about:blank", safe=string.punctuation)


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in the WARC format `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def to_hex_digest(warc_digest: str) -> str:
    """Convert a labelled base32 digest to lowercase hex without the algorithm prefix."""
    return base64.b32decode(warc_digest.partition(":")[2]).hex()


def head(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line. Fields set to None are omitted."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header lines into a mapping of field names to values."""
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record, recomputing its content length and block digest. The output is deterministic."""
    header = head(
        VERSION,
        {
            **fields,
            "WARC-Block-Digest": labelled_digest(block),
            "Content-Length": len(block),
        },
    )
    return gzip.compress(header + block + BLANK_LINE, COMPRESSION_LEVEL, mtime=0)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a gzipped archive. Raise on a corrupt record."""
    with gzip.open(file) as stream:
        while first_line := stream.readline():
            if not first_line.startswith(b"WARC/"):
                raise ValueError(
                    f"Expected the start of a record, not {first_line[:40]!r}."
                )
            fields = parse_header_fields(
                list(iter(lambda: stream.readline().rstrip(), b""))
            )
            block = stream.read(int(fields["Content-Length"]))
            if (
                stream.read(len(BLANK_LINE)) != BLANK_LINE
                or labelled_digest(block) != fields["WARC-Block-Digest"]
            ):
                raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged.")
            yield fields, block
