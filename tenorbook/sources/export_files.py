"""Read and parse the legacy system's CSV export.

Spark's CSV reader silently repairs broken quoting and only detects a header on a file's first line.
Every input line has to be accounted for, so the files are read as text, which is equally splittable
across tasks, and each line is classified before the declared schema is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    get,
    left,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tenorbook.functions.numbers import parse_cents
from tenorbook.sources.book import AGREEMENT_COLUMNS, Book
from tenorbook.sources.workspace import new_folder

HEADER = ",".join(AGREEMENT_COLUMNS)
LINES_SCHEMA = "file_name string, line_text string"

# Field values that are parsed as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
_UNQUOTED_FIELD = r'[^",]*+'
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|{_UNQUOTED_FIELD})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD}){{0,{len(AGREEMENT_COLUMNS) - 1}}}+\z"
_CONTENT_AFTER_COMMA = rf',"?((?<="){_INSIDE_QUOTES}|{_UNQUOTED_FIELD})"?'

_FILE_PARTITION_PREFIX = "file_name="


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the path recursively into ``file_name`` and ``line_text`` rows, in batch or streaming mode.

    A ``file_name=<name>`` partition directory, as written by ``restore_files``, is treated as a single file.
    """
    lines_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    value = col("value")
    line_text = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(
        value
    )
    return lines_df.select(
        _file_name(col("_metadata.file_path")).alias("file_name"),
        line_text.alias("line_text"),
    )


def _file_name(uri: Column) -> Column:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    parent_dir = substring_index(substring_index(uri, "/", -2), "/", 1)
    base_name = substring_index(uri, "/", -1)
    is_part_file = parent_dir.startswith(_FILE_PARTITION_PREFIX)
    partition_value = substr(parent_dir, lit(len(_FILE_PARTITION_PREFIX) + 1))
    # Spark encodes a partition value twice: once for the directory name and again for the URI.
    decoded = when(
        is_part_file, percent_decode(percent_decode(partition_value))
    ).otherwise(percent_decode(base_name))
    return (
        when(uri.contains("%"), decoded)
        .when(is_part_file, partition_value)
        .otherwise(base_name)
    )


def restore_files(archived_lines_df: DataFrame, output_dir: str) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``line_text``) as CSV files in a new directory.

    No shuffle is needed: each task writes its own part file per source file. Records never span lines, so it
    does not matter which part file holds a line. Any line after the first that starts with a byte order mark
    (BOM) gets a header line prepended, so it never starts a part file, where readers would strip the BOM.
    """
    line = col("line_text")
    has_embedded_bom = line.startswith("\N{ZERO WIDTH NO-BREAK SPACE}") & (
        col("line_no") > 1
    )
    bom_safe_line = when(has_embedded_bom, concat(lit(f"{HEADER}\n"), line)).otherwise(
        line
    )
    sorted_df = archived_lines_df.sortWithinPartitions("file_name", "line_no").select(
        "file_name", bom_safe_line
    )
    sorted_df.write.partitionBy("file_name").text(output_dir)


def restore_archive(book: Book) -> str:
    """Restore all of the book's archived export files to a new directory on shared storage and return its path."""
    output_dir = new_folder(book.spark, "export-files")
    restore_files(book.agreement_export_lines, output_dir)
    return output_dir


def classify_line() -> Column:
    """Classify ``line_text`` as ``header``, ``blank``, ``record`` or ``malformed``.

    A line is malformed if it has too many fields, or a quote that does not enclose a whole field.
    """
    line = col("line_text")
    # Fast path: most lines have no quotes, and counting commas is several times cheaper than matching the regex.
    is_unquoted_record = ~line.contains('"') & (
        substring_index(line, ",", len(AGREEMENT_COLUMNS)) == line
    )
    return (
        when(line == HEADER, "header")
        .when(trim(line) == "", "blank")
        .when(is_unquoted_record | line.rlike(_RECORD), "record")
        .otherwise("malformed")
    )


def split_fields() -> Column:
    """Split the record in ``line_text`` into an array of fields, stripping enclosing quotes."""
    line = col("line_text")
    extracted_fields = regexp_extract_all(
        concat(lit(","), line), lit(_CONTENT_AFTER_COMMA)
    )
    return when(line.contains('"'), extracted_fields).otherwise(split(line, ","))


def field_text(fields: Column, name: str) -> Column:
    """Return the named field from a ``split_fields`` array, unescaped, or null if it is absent or a null marker."""
    text = get(fields, AGREEMENT_COLUMNS.index(name))
    return when(~text.isin(*NULL_MARKERS), replace(text, lit('""'), lit('"')))


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse records into raw agreements with ``file_name`` first. Dates stay strings; invalid amounts become null."""
    fields_df = lines_df.filter(classify_line() == "record").select(
        "file_name", split_fields().alias("fields")
    )
    raw_df = fields_df.select(
        "file_name",
        *[field_text(col("fields"), name).alias(name) for name in AGREEMENT_COLUMNS],
    )
    return raw_df.withColumn("monthly_payment", parse_cents(col("monthly_payment")))


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with their file names."""
    return lines_df.filter(classify_line() == "malformed")


def read_agreements_csv(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read raw agreements from a CSV file or a directory of CSV files.

    Malformed lines are skipped or, if ``strict``, fail the read. ``AgreementLoad`` quarantines them instead.
    """
    lines_df = read_lines(spark.read, path)
    if strict:
        malformed_error = raise_error(
            format_string("%s has a malformed line: %s", "file_name", "line_text")
        )
        lines_df = lines_df.withColumn(
            "line_text",
            when(classify_line() == "malformed", malformed_error).otherwise(
                col("line_text")
            ),
        )
    return parse_records(lines_df).drop("file_name")
