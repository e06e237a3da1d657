"""A content-addressed archive of WARC records (ISO 28500).

An archive is a directory with two Parquet tables. ``payloads`` holds the deduplicated payloads, keyed by SHA-256
(``address``). ``headers`` holds the exact bytes that precede each record's payload, along with that address.
Joining the two restores every record byte for byte.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from tenorbook.functions.columns import column
from tenorbook.llm.corpus import (
    STEP_SETTINGS,
    let,
    nulls_last_key,
    store,
    text_or_empty,
)
from tenorbook.operators.skew import lookup_join
from tenorbook.session import temporary_settings

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Extension fields, as allowed by the standard: the id of a record's page and of the page it revisits.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_SCHEMAS = {
    "headers": "header binary, address string, holds_payload boolean",
    "payloads": "address string, payload binary",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
# Each record's offset depends on the previous record, so a task must read a file from the beginning.
_NO_FILE_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "256g",
    "spark.sql.files.openCostInBytes": "256g",
}


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 in upper-case Base32, the WARC digest format. Ten hex digits map to eight Base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        return concat(
            *[
                lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            ]
        )

    base32hex_digest = let(sha1(content), hex_to_base32)
    return translate(
        base32hex_digest,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _content_address(payload: Column) -> Column:
    return sha2(payload, 256)


def _extract_header(content: Column) -> Column:
    """Return the bytes before the first blank line as a string."""
    return substring_index(content.cast("string"), _BLANK_LINE, 1)


def header_field(record: Column, name: str) -> Column:
    """Return the value of a field in a record's WARC header, or null if it is missing or empty."""
    value = regexp_extract(
        _extract_header(record), rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))


def split_record(record: Column) -> Column:
    """Split a complete record into a struct of ``header`` (including any HTTP header) and ``payload``."""
    separator_length = len(_BLANK_LINE)
    end = length(record) - separator_length
    block_start = octet_length(_extract_header(record)) + separator_length
    is_http = lower(header_field(record, "Content-Type")).startswith("application/http")
    http_length = when(
        is_http,
        octet_length(_extract_header(substr(record, block_start + 1)))
        + separator_length,
    ).otherwise(0)

    def split_at(offset: Column) -> Column:
        header = substr(record, lit(1), offset)
        payload = substr(record, offset + 1, end - offset)
        return struct(header.alias("header"), payload.alias("payload"))

    return let(least(block_start + http_length, end), split_at)


def _build_header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header block, including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(_BLANK_LINE))


def _escape_header_value(value: Column) -> Column:
    """Percent-encode spaces and control characters to prevent header injection."""

    def escape(token: Column) -> Column:
        return when(
            token.rlike(r"[\x00-\x20\x7F]"), concat(lit("%"), F.hex(token))
        ).otherwise(token)

    tokens = regexp_extract_all(
        value.cast("string"), lit(r"[^\x00-\x20\x7F]+|[\x00-\x20\x7F]"), 0
    )
    return array_join(transform(tokens, escape), "")


def _record_id(*parts: Column) -> Column:
    """Build a version 8 UUID from a hash of ``parts``."""
    hex_digest = sha2(concat_ws(" ", *parts), 256)
    return regexp_replace(
        hex_digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).+", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(posixpath.join(location, name))


def _write_archive(headers: DataFrame, payloads: DataFrame, location: str) -> None:
    """Write the payloads deduplicated by content, check for hash collisions, then write the headers."""
    spark = headers.sparkSession
    with temporary_settings(spark, STEP_SETTINGS):
        distinct_payloads = payloads.distinct().select(
            _content_address(col("payload")).alias("address"), "payload"
        )
        distinct_payloads.write.parquet(
            posixpath.join(location, "payloads"), compression="zstd"
        )
        collision = (
            _table(spark, location, "payloads")
            .groupBy("address")
            .count()
            .filter("count > 1")
            .first()
        )
        if collision:
            raise ValueError(
                f"Different payloads share the address {collision.address}."
            )
        headers.write.parquet(posixpath.join(location, "headers"), compression="zstd")


def archive_pages(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: dt.datetime = EPOCH,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write a new archive with one record per row, using the full UTF-8 encoded HTML as the payload.

    Among records with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is a
    response and the rest are revisits of it. Headers are built from digests, so payloads are shuffled only once.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Null ids sort last and omit
    the page id field. Duplicate rows each get a record, one of which is the response. Other columns are ignored.
    Empty input gives an empty archive. The write fails if ``location`` already contains an archive.
    """
    payload = text_or_empty(html_column).cast("binary")
    page_digests = pages.select(
        column(id_column).alias("id"),
        monotonically_increasing_id().alias("serial"),
        coalesce(
            nullif(_escape_header_value(column(url_column)), lit("")),
            lit("about:blank"),
        ).alias("url"),
        _content_address(payload).alias("address"),
        sha1_base32(payload).alias("digest"),
        length(payload).cast("long").alias("bytes"),
    )
    captures = store(page_digests).withColumn(
        "record_id", _record_id(*map(col, ("url", "address", "serial")))
    )
    sort_key = nulls_last_key(*map(col, ("id", "url", "serial", "record_id")))
    originals = (
        captures.filter(col("bytes") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.min(sort_key).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_revisit = coalesce(col("original.serial") != col("serial"), lit(False))
    warc_date = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": col("bytes"),
    }
    http_header = _build_header_block("HTTP/1.1 200 OK", http_fields)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": warc_date,
        REFERS_TO_PAGE_ID: _escape_header_value(col("original.id")),
    }
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        PAGE_ID: _escape_header_value(col("id")),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("bytes")),
    }
    header = concat(_build_header_block("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )
    headers = lookup_join(captures, originals, ["address"], "left").select(
        header.alias("header"), "address", (~is_revisit).alias("holds_payload")
    )
    _write_archive(headers, pages.select(payload.alias("payload")), location)


def archive_records(records: DataFrame, location: str) -> None:
    """Write a new archive of complete WARC records of any type, as read by ``read_warc_files``. Nulls are skipped."""
    parts = records.filter(isnotnull("record")).select(
        inline(array(split_record(col("record"))))
    )
    headers = parts.select(
        "header",
        _content_address(col("payload")).alias("address"),
        lit(True).alias("holds_payload"),
    )
    _write_archive(headers, parts.select("payload"), location)


def restore_records(spark: SparkSession, location: str) -> DataFrame:
    """Return each archived ``record`` and its ``payload``; revisits from ``archive_pages`` get the original payload.

    Payloads are verified against their addresses on read, and a corrupt or missing payload raises an error.
    The join handles skew by spreading heavily shared payloads across several tasks.
    """

    def payload_error(reason: str) -> Column:
        return raise_error(concat(lit(f"A payload is {reason}: "), "address"))

    payload = col("payload")
    verified_payload = when(
        _content_address(payload) == col("address"), payload
    ).otherwise(payload_error("damaged"))
    payloads = _table(spark, location, "payloads").select(
        "address", verified_payload.alias("payload")
    )
    joined = lookup_join(
        _table(spark, location, "headers"), payloads, ["address"], "left"
    )
    validated = joined.withColumn(
        "payload", coalesce(payload, payload_error("missing"))
    )
    body = when(col("holds_payload"), payload).otherwise(lit(b""))
    return validated.select(
        concat("header", body, lit(_BLANK_LINE.encode())).alias("record"), payload
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Export each ``record`` to gzipped WARC files in a new directory, one file per task, for use by other tools."""
    unterminated = substr("record", lit(1), length("record") - len(_BLANK_LINE)).cast(
        "string"
    )
    records.select(unterminated).write.text(
        output_dir, compression="gzip", lineSep=_BLANK_LINE
    )


def _pop_complete_records(buffer: bytearray) -> Iterator[bytes]:
    """Yield and remove the complete records at the start of ``buffer``."""
    separator = _BLANK_LINE.encode()
    while True:
        while buffer[:2] == separator[:2]:
            del buffer[:2]
        if not buffer:
            return
        header_end = buffer.find(separator)
        length_match = _CONTENT_LENGTH.search(bytes(buffer[:header_end]))
        if not (length_match and buffer.startswith(b"WARC/")):
            raise ValueError(f"Not a WARC record: {bytes(buffer[:60])!r}")
        record_end = header_end + int(length_match[1]) + 2 * len(separator)
        if len(buffer) < record_end:
            return
        if buffer[record_end - len(separator) : record_end] != separator:
            raise ValueError(
                f"A record does not end where it says: {bytes(buffer[:header_end])!r}"
            )
        yield bytes(buffer[:record_end])
        del buffer[:record_end]


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` from ``*.gz`` and ``*.warc`` files recursively, failing on malformed or truncated records.

    Each task streams a file in chunks delimited by blank lines, so it buffers little more than one record. Spark
    would split uncompressed files, so they are read eagerly with splitting disabled and written to shared storage.
    """

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for batch in batches:
            records = []
            for chunk in batch.column(0).to_pylist():
                buffer += chunk + _BLANK_LINE.encode()
                records += _pop_complete_records(buffer)
            yield pa.record_batch({"record": pa.array(records, pa.binary())})
        if buffer:
            raise ValueError("A WARC file ends in the middle of a record.")

    def read_records(glob_pattern: str) -> DataFrame:
        chunks = spark.read.text(
            path,
            lineSep=_BLANK_LINE,
            pathGlobFilter=glob_pattern,
            recursiveFileLookup=True,
        )
        return chunks.select(col("value").cast("binary")).mapInArrow(
            parse_records, "record binary"
        )

    gzipped = read_records("*.gz")
    with temporary_settings(spark, _NO_FILE_SPLIT_SETTINGS, override=True):
        uncompressed = read_records("*.warc")
        return (
            gzipped.union(store(uncompressed)) if uncompressed.inputFiles() else gzipped
        )
