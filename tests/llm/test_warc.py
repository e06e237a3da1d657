import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenorbook.llm import plans, warc
from tenorbook.session import temporary_settings
from tests.helpers import assert_same_rows, rows, table, values
from tests.llm.corpora import with_clashing_columns

SCHEMA = "page_id long, url string, html string"

# Synthetic pages; one URL attempts CRLF header injection.
PAGES = [
    (7, "https://example.org/b", "<p>Grüße</p>"),
    (3, "https://example.org/a", "<p>Grüße</p>"),
    (3, "https://example.org/a", "<p>Grüße</p>"),
    (None, "https://example.org/c", "<p>Grüße</p>"),
    (4, None, None),
    (5, "https://example.org/x y\r\nPage-ID: 99", ""),
    (
        6,
        "https://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\r\n\r\n\r\n",
    ),
    (8, "https://example.org/long", "long " * 400_000),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def parse_warc_records(stream):
    """Yield the header fields and content block of each record, parsed according to the WARC 1.1 specification."""
    while stream.readline() == b"WARC/1.1\r\n":
        fields = dict(
            line.decode().rstrip().split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        yield fields, stream.read(int(fields["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"
    assert stream.read() == b""


def build_warc_record(record_type, content_type, block):
    header = f"WARC/1.0\r\nwarc-type:  {record_type}\r\nContent-Type: {content_type}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_archive_handles_edge_case_pages_and_deduplicates_payloads(
    spark, tmp_path, as_if_large
):
    with_clashing_columns(
        table(spark, SCHEMA, PAGES), "address", "payload"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    result = plans.web_archive(spark, str(tmp_path), f"{tmp_path}/archive").drop(
        "record_bytes"
    )
    refers_to = [3, None, 3, 3, None, 4, None, None]
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "response" if original is None else "revisit",
            original,
        )
        for (page_id, _, html), original in zip(PAGES, refers_to)
    ]
    assert_same_rows(rows(result), expected)
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 4


def test_exported_files_are_valid_and_round_trip(spark, tmp_path):
    warc.archive_pages(
        table(spark, SCHEMA, PAGES), f"{tmp_path}/archive", min_revisit_bytes=1
    )
    restored_df = warc.restore_records(spark, f"{tmp_path}/archive")
    warc.write_warc_files(restored_df, f"{tmp_path}/files")
    assert rows(warc.read_warc_files(spark, f"{tmp_path}/files")) == rows(
        restored_df, "record"
    )

    records = [
        record
        for file in (tmp_path / "files").glob("*.gz")
        for record in parse_warc_records(gzip.open(file))
    ]
    blocks_by_id = {fields["WARC-Record-ID"]: block for fields, block in records}
    assert (
        len(blocks_by_id) == len(PAGES)
        and sum(fields["WARC-Type"] == "revisit" for fields, _ in records) == 3
    )
    for fields, _ in records:
        payload = blocks_by_id[
            fields.get("WARC-Refers-To", fields["WARC-Record-ID"])
        ].partition(b"\r\n\r\n")[2]
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload.decode())}"


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256))
    records = [
        build_warc_record("warcinfo", "application/warc-fields", b"software: none\r\n"),
        build_warc_record(
            "response",
            "application/http",
            b"HTTP/1.0 200 \xe9\r\nX-Try: 1\r\n\r\n" + image,
        ),
        build_warc_record(
            "response",
            "application/http",
            b"HTTP/1.0 200 OK\r\nX-Try: 2\r\n\r\n" + image,
        ),
        build_warc_record("resource", "image/png", image),
        build_warc_record("request", "application/http", b"GET / HTTP/1.0"),
        build_warc_record("metadata", "text/plain", b""),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"), f"{tmp_path}/archive"
    )
    assert sorted(
        values(warc.restore_records(spark, f"{tmp_path}/archive"), "record")
    ) == sorted(records)
    assert (
        pq.read_table(tmp_path / "archive/payloads")["payload"].to_pylist().count(image)
        == 1
    )


def test_reads_plain_and_gzipped_files_recursively_and_intact_with_small_splits(
    spark, tmp_path
):
    nested_record = build_warc_record(
        "resource", "text/plain", b"\r\n" * 5 + bytes(range(256))
    )
    records = [
        build_warc_record("resource", "application/warc", nested_record * count)
        for count in range(30)
    ]
    (tmp_path / "day=2").mkdir()
    (tmp_path / "first.warc").write_bytes(b"".join(records[:10]))
    (tmp_path / "day=2/second.warc").write_bytes(b"".join(records[10:20]))
    (tmp_path / "day=2/third.warc.gz").write_bytes(
        gzip.compress(b"".join(records[20:]))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert sorted(
            values(warc.read_warc_files(spark, str(tmp_path)), "record")
        ) == sorted(records)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1k"


def test_read_raises_on_truncated_file(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(build_warc_record("resource", "text/plain", b"x" * 50)[:-20])
    )
    with pytest.raises(Exception, match="in the middle of a record"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("payloads", "problem"), [([b"altered"], "damaged"), ([], "missing")]
)
def test_restore_raises_on_corrupt_or_missing_payload(
    spark, tmp_path, payloads, problem
):
    # Deliberately build an archive whose payload is missing or does not match its content hash.
    content_hash = hashlib.sha256(b"original").hexdigest()
    pq.write_table(
        pa.table({"header": [b""], "address": [content_hash], "holds_payload": [True]}),
        tmp_path / "headers",
    )
    payloads_df = table(
        spark,
        "address string, payload binary",
        [(content_hash, payload) for payload in payloads],
    )
    payloads_df.write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match=f"payload is {problem}"):
        warc.restore_records(spark, str(tmp_path)).collect()


def test_empty_input_creates_empty_archive_that_is_not_overwritten(spark, tmp_path):
    warc.archive_pages(table(spark, SCHEMA, []), str(tmp_path))
    assert warc.restore_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        warc.archive_pages(table(spark, SCHEMA, PAGES), str(tmp_path))
