"""Build WARC 1.1 (ISO 28500) records in Spark and parse them from streams."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    substring,
    translate,
)

LINE_END = "\r\n"
RECORD_END = 2 * LINE_END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Read in bounded chunks: lengths in the archive may be corrupt and are unsafe as buffer sizes.
READ_BYTES = 1 << 20


class CorruptArchiveError(Exception):
    """Raised when a WARC record is malformed or truncated."""


class Record(NamedTuple):
    """A WARC record: raw header, header fields keyed by lowercase name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        return self.header + self.block + RECORD_END.encode()

    def http_parts(self) -> tuple[str | None, bytes]:
        """Return the HTTP header (None if the block is not an HTTP message) and the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(RECORD_END.encode())
        return header.decode("latin-1"), payload


def payload_digest(payload: Column) -> Column:
    """Compute the payload's SHA-1 digest in uppercase Base32."""
    sha1 = F.sha1(payload)
    groups = [
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    ]
    return translate(concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header with its terminating blank line, omitting null fields."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END))


def read_stream(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream, holding one in memory at a time."""
    while line := stream.readline(READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"Expected a record, found {line[:40]!r}.")
        header, fields = _read_header(stream, line)
        length = fields.get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError("A record has no valid Content-Length.")
        yield Record(header, fields, _read_block(stream, int(length)))


def _read_header(stream: BinaryIO, first_line: bytes) -> tuple[bytes, dict[str, str]]:
    lines, fields, name = [first_line], {}, None
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise CorruptArchiveError("The archive ends inside a header.")
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return b"".join([*lines, line]), fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    chunks = []
    while length:
        chunks.append(stream.read(min(length, READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("The archive ends inside a record.")
        length -= len(chunks[-1])
    return b"".join(chunks)
