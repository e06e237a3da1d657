"""File streaming sources over landing directories, and helpers to replay stored messages into them."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tenorbook.sources import export_files, files
from tenorbook.sources.book import SCHEMAS, Book
from tenorbook.sources.workspace import new_folder

EXPORT_FILES = "export_files"
CHANGES = "agreement_changes"
PAYMENT_FEED = "payment_feed"

BATCH_BYTES_SETTING = "spark.tenorbook.stream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 2**30


def _build_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes a backlog in micro-batches of bounded size."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
    )


def message_stream(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Stream a Parquet file, or the files arriving under a directory, using the named table's schema."""
    # A file source accepts a single file only as a glob, which can silently match nothing, so check the path first.
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"There is nothing to stream {table_name} from: {path} does not exist."
        )
    parent_dir, base_name = posixpath.split(path.rstrip("/"))
    glob_pattern = posixpath.join(
        parent_dir, "{" + re.sub(r"([\\{}\[\]*?,])", r"\\\1", base_name) + "}"
    )
    return (
        _build_stream_reader(spark)
        .schema(SCHEMAS[table_name])
        .parquet(glob_pattern, recursiveFileLookup=True)
    )


def export_line_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream lines from the CSV export files arriving in the landing directory."""
    return export_files.read_lines(_build_stream_reader(spark), landing_dir)


def open_stream(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Open a source named in a job's ``streams``: the export files, or messages for one of the book's tables."""
    return (
        export_line_stream(spark, path)
        if name == EXPORT_FILES
        else message_stream(spark, name, path)
    )


def table_stream(book: Book, table_name: str) -> DataFrame:
    """Read one of the book's tables as a stream."""
    return message_stream(book.spark, table_name, book.path(table_name))


def replay_table(
    book: Book, table_name: str, arrives_first: Column
) -> Iterator[DataFrame]:
    """Write a stored table to a new landing directory in two batches, yielding the directory's stream after each."""
    landing_dir = new_folder(book.spark, "landing")
    for batch_index, predicate in enumerate(
        (arrives_first, ~arrives_first.eqNullSafe(True))
    ):
        book.table(table_name).filter(predicate).write.parquet(
            posixpath.join(landing_dir, f"delivery-{batch_index}")
        )
        yield message_stream(book.spark, table_name, landing_dir)


def replay_export_files(book: Book) -> Iterator[DataFrame]:
    """Restore the first archived export file to a new directory, then the rest, yielding its stream after each."""
    lines_df = book.agreement_export_lines
    landing_dir = new_folder(book.spark, "landing")
    is_first_file = col("file_name").eqNullSafe(
        lines_df.agg(F.min("file_name")).first()[0]
    )
    for batch_index, predicate in enumerate((is_first_file, ~is_first_file)):
        export_files.restore_files(
            lines_df.filter(predicate),
            posixpath.join(landing_dir, f"delivery-{batch_index}"),
        )
        yield export_line_stream(book.spark, landing_dir)
