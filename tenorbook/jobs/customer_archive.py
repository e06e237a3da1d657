"""Archive customers whose business has ended by moving all their rows out of the live tables."""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tenorbook.operators.retention import ended_customers, count_customer_rows
from tenorbook.operators.skew import lookup_join
from tenorbook.session import temporary_settings
from tenorbook.sources import files
from tenorbook.sources.batch_tables import AppendTable
from tenorbook.sources.book import SCHEMAS, Book
from tenorbook.sources.outputs import OutputFolder
from tenorbook.sources.workspace import materialise_and_count

logger = logging.getLogger(__name__)

# Tables that hold customer data, mapped to the join key used to find a customer's rows.
TABLES = {
    "customers": "customer_id",
    "agreements": "agreement_id",
    "payments": "agreement_id",
    "customer_accounts": "customer_id",
}

_ARCHIVE_CANDIDATES = "leavers"
_ARCHIVE_FLAG_COLUMN = "is_leaving"

# Each task writes retained and archived rows concurrently. Spark falls back to sorting if it reaches the open writer
# limit. The row group size is halved so that the two writers together buffer no more than one normally would.
_SPLIT_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "parquet.block.size": str(64 * 2**20),
}


@dataclass(frozen=True)
class CustomerArchive:
    """Moves rows from four live tables to their archive tables in numbered runs.

    A run first persists its candidates, so a restart never selects them from partially archived tables. A single pass
    over each table then writes a new live version and stages the rows to archive, which are appended as a batch.
    The version and batch become visible only when both are complete, so each row is in exactly one table even if the
    job fails. After the commit, older live versions and staged rows are no longer read and may be expired.
    Concurrent writers are not supported.
    """

    outputs: OutputFolder

    def create(self, book: Book) -> None:
        """Start each live table that does not exist yet as a copy of the book's."""
        for name in TABLES:
            if not self.outputs.has(f"live_{name}.0"):
                self.outputs.replace(f"live_{name}.0", book.table(name))

    def run(self, cutoff: dt.date) -> None:
        """Archive customers whose business ended before the cutoff. If there are none, no table is modified."""
        self.begin(cutoff)
        self.resume()

    def begin(self, cutoff: dt.date) -> None:
        """Complete any interrupted run, then persist the candidates for the next one."""
        self.resume()
        agreements = self.live("agreements")
        ended = ended_customers(
            self.live("customers"), agreements, self.live("payments"), cutoff
        )
        ended, ended_count = materialise_and_count(ended)
        logger.info("archive: %d live customers ended before %s.", ended_count, cutoff)
        if ended_count:
            candidates = lookup_join(
                agreements.select("customer_id", "agreement_id"),
                ended,
                ["customer_id"],
                "left_semi",
            )
            self.outputs.replace(
                f"{_ARCHIVE_CANDIDATES}.{self._latest(_ARCHIVE_CANDIDATES) + 1}",
                candidates,
            )

    def resume(self) -> None:
        """Apply the latest run to every table it has not yet processed."""
        for name in TABLES:
            self.move(name)

    def move(self, name: str) -> None:
        """Apply the latest run to one table, unless it is already applied."""
        run_id = self._latest(_ARCHIVE_CANDIDATES)
        if self._latest(f"live_{name}") == run_id:
            return
        version = f"live_{name}.{run_id}"
        if not self.outputs.has(version):
            files.write_marker(
                self.outputs.spark, self._hold(version), "waiting for its archive batch"
            )
            self._split(name, run_id)
        self._archive(name).append(
            str(run_id), self.outputs.read(version).filter(_ARCHIVE_FLAG_COLUMN)
        )
        files.write_marker(self.outputs.spark, self._hold(version))

    def live(self, name: str) -> DataFrame:
        """Read the latest committed version of a live table."""
        table = f"live_{name}"
        stored = self.outputs.read(f"{table}.{self._latest(table)}")
        return (
            stored.filter(~col(_ARCHIVE_FLAG_COLUMN)).drop(_ARCHIVE_FLAG_COLUMN)
            if _ARCHIVE_FLAG_COLUMN in stored.columns
            else stored
        )

    def archived(self, name: str) -> DataFrame:
        """Read the rows archived from a live table."""
        is_committed = col("batch").cast("int") <= self._latest(f"live_{name}")
        return self._archive(name).read().filter(is_committed).drop("batch")

    def census(self) -> DataFrame:
        """Return row counts per customer and ``place`` (live or archive)."""
        live, archived = (
            count_customer_rows(*map(read, TABLES)).withColumn("place", lit(location))
            for location, read in (("live", self.live), ("archive", self.archived))
        )
        return live.union(archived).select(
            "customer_id", "place", "agreement_count", "payment_count", "account_count"
        )

    def _archive(self, name: str) -> AppendTable:
        return AppendTable(self.outputs, f"archived_{name}", SCHEMAS[name])

    def _split(self, name: str, run_id: int) -> None:
        """Write the table's next version, partitioned by the archive flag."""
        live, join_key = self.live(name), TABLES[name]
        candidates = (
            self.outputs.read(f"{_ARCHIVE_CANDIDATES}.{run_id}", [join_key])
            .distinct()
            .withColumn(_ARCHIVE_FLAG_COLUMN, lit(True))
        )
        archive_flag = isnotnull(_ARCHIVE_FLAG_COLUMN).alias(_ARCHIVE_FLAG_COLUMN)
        flagged = lookup_join(live, candidates, [join_key], "left").select(
            *live.columns, archive_flag
        )
        with temporary_settings(self.outputs.spark, _SPLIT_SETTINGS, override=True):
            self.outputs.replace(
                f"live_{name}.{run_id}", flagged, [_ARCHIVE_FLAG_COLUMN]
            )

    def _hold(self, version: str) -> str:
        """Return the path of the version's pending marker. Emptying the marker commits the version."""
        return posixpath.join(self.outputs.location, "_held", version)

    def _counts(self, version: str) -> bool:
        return self.outputs.has(version) and not files.read_marker(
            self.outputs.spark, self._hold(version)
        )

    def _latest(self, table: str) -> int:
        """Return the id of the last run that committed a version of the table, or 0 if there is none."""
        return next(
            run_id for run_id in count() if not self._counts(f"{table}.{run_id + 1}")
        )
