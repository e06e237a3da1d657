"""Named Parquet, CSV and text outputs under one base path, each fully overwritten on write."""

from __future__ import annotations

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from tenorbook.functions.columns import column
from tenorbook.sources import files
from tenorbook.sources.workspace import new_folder

logger = logging.getLogger(__name__)

# A worksheet has 1,048,576 rows, one of which is the header.
MAX_WORKSHEET_ROWS = 1_048_575

# RFC 4180 quoting with whitespace preserved. Nulls are written as empty fields and empty strings as "".
_LOSSLESS_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class UnknownTableError(LookupError):
    """No fully written table exists under the requested name."""


class UnknownColumnError(LookupError):
    """A requested column is not in the table."""


def validate_name(name: str) -> str:
    """Validate and return the name, rejecting anything that could allow path traversal or SQL injection."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.\w+)*", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits, underscores and dots."
        )
    return name


def select_columns(
    df: DataFrame, name: str, columns: Sequence[str] | None
) -> DataFrame:
    """Select the requested columns in the given order, or all columns if ``columns`` is None."""
    if columns is None:
        return df
    missing_columns = [col_name for col_name in columns if col_name not in df.columns]
    if missing_columns:
        raise UnknownColumnError(
            f"Table {name!r} has no column {missing_columns}; its columns are {df.columns}."
        )
    return df.select(*map(column, columns))


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory, with one subdirectory per named output.

    The ``_outputs/<name>`` marker records that the job owns a subdirectory and, once the write completes, its
    format and schema. A directory without a marker is never overwritten, and a partial write is never read.
    """

    spark: SparkSession
    location: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> OutputFolder:
        """Return a new, empty ``OutputFolder`` on the cluster's shared storage."""
        return cls(spark, new_folder(spark, label))

    @classmethod
    def given_or_fresh(cls, spark: SparkSession, location: str | None) -> OutputFolder:
        """Return the ``OutputFolder`` at ``location``, or a new one if no location is given."""
        return cls(spark, location) if location else cls.fresh(spark, "outputs")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return posixpath.join(self.location, validate_name(name))

    def has(self, name: str) -> bool:
        """Return whether the named output has been fully written."""
        return bool(files.read_marker(self.spark, self._record(name)))

    def claim(self, name: str) -> str:
        """Reserve a subdirectory for writing and return its path. Raise if it exists without an ownership marker."""
        path = self.path(name)
        if not files.exists(self.spark, self._record(name)):
            if files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} was not written by this library and will not be replaced."
                )
            files.write_marker(self.spark, self._record(name))
        return path

    def refuse_as_source(self, name: str, df: DataFrame) -> None:
        """Raise if ``df`` reads from the named output, since overwriting it would delete the input before it is read."""
        path = self.path(name)
        if files.exists(self.spark, path) and files.reads_from_folder(df, path):
            raise ValueError(
                f"{path} cannot be replaced by rows that are read from it."
            )

    def mark_stale(self, name: str) -> None:
        """Invalidate the named output so it cannot be read until it is rewritten."""
        if self.has(name):
            files.write_marker(self.spark, self._record(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        tallies: Mapping[str, Column] | None = None,
    ) -> int:
        """Overwrite the named output with ``df`` as Parquet and return the row count.

        Rows matching each condition in ``tallies`` are counted during the write.
        """
        return self._replace(name, df, "parquet", {}, partition_by, tallies)

    def tallies(self, name: str) -> dict[str, int]:
        """Return the per-condition row counts observed when the named table was written."""
        return self._stored(name)["tallies"]

    def replace_csv(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rows_per_file: int = MAX_WORKSHEET_ROWS,
    ) -> int:
        """Overwrite the named output with lossless CSV. Each file has a header and, by default, fits a worksheet."""
        if rows_per_file < 1:
            raise ValueError("rows_per_file must be at least 1.")
        options = {**_LOSSLESS_CSV, "maxRecordsPerFile": str(rows_per_file)}
        if len(df.columns) - len(partition_by) == 1:
            # In a single-column file, a null would be an empty line, which CSV readers skip.
            options["nullValue"] = _generate_null_sentinel()
        return self._replace(name, df, "csv", options, partition_by)

    def replace_text(self, name: str, lines_df: DataFrame) -> int:
        """Write one string column as UTF-8 text. Concatenating the part files in name order preserves row order."""
        return self._replace(name, lines_df, "text", {"lineSep": "\n"}, ())

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read an output with the schema it was written with, optionally selecting a subset of columns."""
        metadata = self._stored(name)
        schema = StructType.fromJson(metadata["schema"]).toNullable()
        reader = self.spark.read.format(metadata["format"]).schema(schema)
        if metadata["format"] == "csv":
            # With a non-default nullValue, Spark reads "" as an empty string and an empty field as null.
            reader = reader.option("nullValue", _generate_null_sentinel())
        # Spark puts partition columns last, so restore the original column order.
        return select_columns(
            reader.options(**metadata["options"]).load(self.path(name)).to(schema),
            name,
            columns,
        )

    def _record(self, name: str) -> str:
        return posixpath.join(self.location, "_outputs", validate_name(name))

    def _stored(self, name: str) -> dict:
        metadata_json = files.read_marker(self.spark, self._record(name))
        if not metadata_json:
            raise UnknownTableError(
                f"There is no complete table {name!r} in {self.location}."
            )
        return json.loads(metadata_json)

    def _replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        options: dict[str, str],
        partition_by: Sequence[str],
        tallies: Mapping[str, Column] | None = None,
    ) -> int:
        self.refuse_as_source(name, df)
        self.mark_stale(name)
        path = self.claim(name)
        observation = Observation()
        count_exprs = [
            count_if(condition).alias(label)
            for label, condition in (tallies or {}).items()
        ]
        writer = df.observe(observation, count("*").alias("_rows"), *count_exprs).write
        writer.format(file_format).options(**options).partitionBy(*partition_by).mode(
            "overwrite"
        ).save(path, partitionOverwriteMode="static")
        row_count = observation.get["_rows"]
        observed_counts = {label: observation.get[label] for label in tallies or ()}
        metadata = {
            "format": file_format,
            "options": options,
            "schema": df.schema.jsonValue(),
            "tallies": observed_counts,
        }
        files.write_marker(self.spark, self._record(name), json.dumps(metadata))
        logger.info("Wrote %d rows to %s.", row_count, path)
        return row_count


def _generate_null_sentinel() -> str:
    return f"null-{uuid.uuid4().hex}"
