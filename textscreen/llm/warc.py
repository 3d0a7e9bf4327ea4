"""Write WARC archives, make them seekable, and read records back through an index.

A whole-file gzip archive is not splittable: a single task must read it from the start.
Normalisation decompresses it once, writes each record as a separate gzip member, and stores each
member's offset in a sidecar index. Records can then be read in parallel with random access.
"""

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from textscreen.functions.text import digest
from textscreen.llm.tables import sanitise_text
from textscreen.llm.warc_format import (
    READ_BYTES,
    RECORD_END,
    REVISIT_PROFILE,
    CorruptArchiveError,
    header_block,
    payload_digest,
    read_stream,
)
from textscreen.operators.frames import create_literal_df, get_task_count
from textscreen.operators.skew import SaltedRows
from textscreen.sources.files import HadoopPath, join_path, unique_name
from textscreen.sources.workspace import materialize

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW_BITS = 31
RANGE_BYTES = 4 << 20
PAGE_URN = "urn:textscreen:page:"

# Maps index and record columns to the WARC header fields they are read from.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
INDEX_SCHEMA = "archive STRING, offset BIGINT, length BIGINT, " + ", ".join(
    f"{name} STRING" for name in HEADER_COLUMNS
)
REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*HEADER_COLUMNS, "http_header"], pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each ``page_id``, ``url`` and ``html`` to whole-file gzip archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a
    response record and the others get revisit records referring to it. Every row produces a record,
    including duplicate rows; rows without an id are responses. Null html becomes an empty payload
    and a null URL becomes ``about:blank``.
    """
    text_cols = [sanitise_text(name).alias(name) for name in ("url", "html")]
    df = pages.select(col("page_id").cast("long"), *text_cols).withColumn(
        "content", digest("html")
    )
    duplicates = materialize(
        df.groupBy("content")
        .agg(count("*").alias("count"), F.max("page_id").alias("original"))
        .where(col("count") > 1)
    )
    is_revisit = (col("page_id") < col("original")) & (
        octet_length("html") >= min_revisit_bytes
    )
    records = (
        SaltedRows(df, "content", "page_id", duplicates)
        .join(duplicates, "left")
        .withColumn("original", when(is_revisit, col("original")))
        .select(_record(captured_at or datetime.now(UTC)))
    )
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=RECORD_END)


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite the archives at ``source`` into ``folder``, indexed, with one gzip member per record.

    Sources may be whole-file gzip, multi-member gzip or uncompressed. Record bytes and order are
    preserved. Returns a report of ``source``, ``archive``, ``records`` and ``error``; for a corrupt
    source, records before the corruption are kept. Files are written atomically under names derived
    only from the source path, so task retries and reruns are idempotent.
    """
    output_dir = HadoopPath(spark, folder).qualified()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(path, output_dir)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, REPORT_SCHEMA)

    files = spark.read.format("binaryFile").load(source).select("path")
    return materialize(
        files.mapInArrow(normalise_partition, from_arrow_schema(REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``archive``, ``offset``, ``length`` and main header fields."""
    index_glob = join_path(folder, f"*{INDEX_SUFFIX}")
    if not HadoopPath(spark, index_glob).exists():
        return create_literal_df(spark, [], INDEX_SCHEMA)
    archive = concat_ws("/", lit(HadoopPath(spark, folder).qualified()), "archive")
    return spark.read.json(index_glob, INDEX_SCHEMA, mode="FAILFAST").withColumn(
        "archive", archive
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the records referenced by ``index_df``; filter it first to fetch a subset.

    Returns the main header fields, the ``http_header`` and the ``payload``, which is empty for a
    revisit record. Nearby records are fetched in a single range read.
    """
    members = sort_array(collect_set(struct("offset", "length")))
    read_ranges = (
        index_df.groupBy("archive", floor(col("offset") / RANGE_BYTES))
        .agg(members.alias("members"))
        .select("archive", "members")
        .repartition(get_task_count(index_df.sparkSession))
    )
    return read_ranges.mapInArrow(_fetch_records, from_arrow_schema(RECORD_SCHEMA))


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a :func:`write_archives` record id; null for any other id."""
    return regexp_extract(record_id, rf"^<{PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _record(captured_at: datetime) -> Column:
    def format_record_id(page_id: Column) -> Column:
        return concat(lit(f"<{PAGE_URN}"), page_id, lit(">"))

    is_revisit = col("original").isNotNull()
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    for unsafe_char in "\r\n\t ":
        url = replace(url, lit(unsafe_char), lit(quote(unsafe_char)))
    http_header = header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("html").cast("string"),
        },
    )
    block = concat(http_header, when(is_revisit, "").otherwise(col("html")))
    record_key = coalesce(
        col("page_id").cast("string"), concat(lit("x"), F.hex("content"))
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id(record_key),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(col("html"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": format_record_id(col("original").cast("string")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(block).cast("string"),
    }
    return concat(header_block("WARC/1.1", fields), block)


def _normalise_archive(source: str, folder: str) -> dict:
    """Normalise one archive in a streaming pass and return its report row."""
    stem = posixpath.basename(source).partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}{ARCHIVE_SUFFIX}"
    report = {
        "source": source,
        "archive": join_path(folder, name),
        "records": 0,
        "error": None,
    }
    # The index is committed last, so it never references an archive that does not exist yet.
    with (
        _open_atomic_writer(report["archive"] + INDEX_SUFFIX) as index,
        _open_atomic_writer(report["archive"]) as archive,
        _open_decompressed(source) as stream,
    ):
        try:
            for record in read_stream(stream):
                member = zlib.compress(record.to_bytes(), wbits=GZIP_WINDOW_BITS)
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                }
                archive.write(member)
                index.write(
                    json.dumps(entry | _header_columns(record.fields)).encode() + b"\n"
                )
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)
    return report


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, members in zip(batch["archive"], batch["members"]):
            offsets, lengths = (field.to_pylist() for field in members.values.flatten())
            fs, path = _resolve_file_system(archive.as_py())
            with fs.open_input_file(path) as file:
                data = file.read_at(offsets[-1] + lengths[-1] - offsets[0], offsets[0])
            rows, buffered_bytes = [], 0
            for offset, length in zip(offsets, lengths):
                member = data[offset - offsets[0] : offset - offsets[0] + length]
                (record,) = read_stream(
                    io.BytesIO(zlib.decompress(member, GZIP_WINDOW_BITS))
                )
                content = dict(zip(("http_header", "payload"), record.http_parts()))
                rows.append(_header_columns(record.fields) | content)
                buffered_bytes += len(record.block)
                if buffered_bytes >= RANGE_BYTES or offset == offsets[-1]:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0


def _header_columns(fields: dict[str, str]) -> dict[str, str]:
    return {
        column: fields[name]
        for column, name in HEADER_COLUMNS.items()
        if name in fields
    }


@contextmanager
def _open_decompressed(location: str) -> Iterator[io.BufferedIOBase]:
    fs, path = _resolve_file_system(location)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), READ_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(GZIP_MAGIC)
            else stream
        )


@contextmanager
def _open_atomic_writer(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it on success."""
    fs, path = _resolve_file_system(location)
    fs.create_dir(posixpath.dirname(path))
    temp_path = join_path(posixpath.dirname(path), unique_name("_draft"))
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=READ_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)


def _resolve_file_system(location: str) -> tuple[pa.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, since tasks have no Hadoop client."""
    scheme, _, rest = location.partition(":")
    return pa.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
