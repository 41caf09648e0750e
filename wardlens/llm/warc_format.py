"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
# Percent-encode control characters so a value cannot inject a line break or a header field.
_CONTROL_CHAR_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x20), 0x7F)}


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip member, so readers can start at any record.

    Fields whose value is ``None`` are omitted.
    """
    lines = [
        f"{name}: {str(value).translate(_CONTROL_CHAR_ESCAPES)}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return (
        compressor.compress(header + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR)
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in an uncompressed stream.

    Field names are lowercased. Raises ``ValueError`` on a corrupt or truncated record.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A WARC record has no valid Content-Length")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise ValueError(
                f"WARC record {fields.get('warc-record-id')} does not end as declared"
            )
        yield fields, block


def split_http(fields: Mapping[str, str], block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header, including the trailing blank line, and its payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return b"", block
    header, separator, payload = block.partition(_RECORD_TERMINATOR)
    return header + separator, payload


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
