"""Incremental Parquet tables with idempotent batch writes."""

from __future__ import annotations

import math
import operator
import posixpath
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from tenorbook.functions.numbers import null_to_zero
from tenorbook.sources import files
from tenorbook.sources.outputs import OutputFolder
from tenorbook.sources.pruning import likely_matches
from tenorbook.sources.workspace import empty_table

# Compaction rewrites an older version only if the newer versions total at least this fraction of its row count.
_REWRITE_THRESHOLD = 0.25


def _validate_batch_name(batch_name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9-]+", batch_name):
        raise ValueError(
            f"{batch_name!r} is not a valid batch name: use letters, digits and hyphens."
        )
    return batch_name


def _overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replacing: str = "static",
) -> None:
    rows.write.partitionBy(*partition_by).mode("overwrite").option(
        "partitionOverwriteMode", replacing
    ).parquet(path)


class ReusedBatchError(ValueError):
    """Raised when increments reuse the name of a batch that was already applied with different rows."""


class AppendTable:
    """A table with one partition per batch. Rerunning a batch overwrites its partition."""

    def __init__(self, outputs: OutputFolder, name: str, schema: str) -> None:
        self._spark = outputs.spark
        self._path = outputs.claim(name)
        self._schema = schema

    def append(self, batch_name: str, rows: DataFrame) -> None:
        """Write the rows to the batch's partition."""
        _overwrite_partitions(
            rows.to(StructType.fromDDL(self._schema)),
            posixpath.join(self._path, f"batch={_validate_batch_name(batch_name)}"),
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        schema = f"{self._schema}, batch string"
        if not files.exists(self._spark, self._path):
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._path)


class PeriodTable:
    """Like ``AppendTable``, but partitioned first by an integer ``period`` so that reads can prune by period."""

    def __init__(self, outputs: OutputFolder, name: str, schema: str) -> None:
        self._spark = outputs.spark
        self._path = outputs.claim(name)
        self._schema = f"{schema}, period bigint, batch string"

    def append(self, batch_name: str, rows: DataFrame) -> None:
        """Write a batch, overwriting any rows it previously wrote to the same periods."""
        batch_df = rows.withColumn("batch", lit(_validate_batch_name(batch_name))).to(
            StructType.fromDDL(self._schema)
        )
        _overwrite_partitions(
            batch_df, self._path, ["period", "batch"], replacing="dynamic"
        )

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the given periods (all by default), including the ``batch`` partition column."""
        partition_dirs = {
            name
            for name in files.list_names(self._spark, self._path)
            if name.startswith("period=")
        }
        if periods is not None:
            partition_dirs &= {f"period={period}" for period in periods}
        if not partition_dirs:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(
            *[posixpath.join(self._path, name) for name in sorted(partition_dirs)]
        )


class _TableVersion(NamedTuple):
    number: int
    since: int
    """The earliest version that this one supersedes, or its own number if it supersedes none."""
    size: int
    """An upper bound on the row count."""
    batch: str
    checksum: str

    @property
    def parts(self) -> int:
        """The bucket count: a power of two near sqrt(size / 1000), so bucket count and bucket size both grow slowly."""
        return 1 << math.isqrt(self.size // 4_000).bit_length()


class _BatchStats(NamedTuple):
    """The row count, checksum and bucket IDs of an incoming batch, computed in a single pass."""

    size: int
    checksum: str
    parts: list[int]


class UpsertTable:
    """A keyed, merge-on-read table whose upsert cost scales with batch size rather than table size.

    A batch writes only its changed rows to the next ``version=N`` partition, and readers take each key's row
    from the latest version. Each version is bucketed by key hash (the ``part`` column), and a batch reads only the
    buckets for its keys. Every ``compact_after`` batches are compacted into one version, along with any older
    versions that are not much larger. A version is committed only once its marker in ``_applied`` exists, so
    each batch is atomic even if the job is interrupted.

    A batch is identified by its name and a checksum of its rows. Replaying it is a no-op, while different rows under
    an existing name are a new *delivery* of that batch. Concurrent writers are not supported.
    """

    def __init__(
        self,
        outputs: OutputFolder,
        name: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = outputs.spark
        self._path = outputs.claim(name)
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._compact_after = compact_after
        self._sort_by = sort_by
        self.refresh()

    def refresh(self) -> None:
        """Reload the commit markers to pick up versions written by another process."""
        markers = [
            name.split("_")
            for name in files.list_names(
                self._spark, posixpath.join(self._path, "_applied")
            )
        ]
        self._versions = [
            _TableVersion(*map(int, int_fields), batch_name, checksum)
            for *int_fields, batch_name, checksum in markers
        ]

    @property
    def is_created(self) -> bool:
        """Whether any version has been committed."""
        return bool(self._versions)

    @property
    def applied_batches(self) -> list[str]:
        """The names of the batches merged so far, oldest first."""
        return list(
            dict.fromkeys(version.batch for version in self._versions if version.batch)
        )

    def create(self, rows: DataFrame) -> None:
        """Write the initial rows, unless the table already exists."""
        if not self.is_created:
            self._store(rows, _TableVersion(0, 0, rows.count(), "", ""))

    def upsert(self, batch_name: str, rows: DataFrame) -> None:
        """Insert or replace rows by key. The input must have one row per key."""
        self._deliver(batch_name, self._take_in(rows), lambda: rows)

    def merge(
        self,
        batch_name: str,
        incoming_df: DataFrame,
        aggregates: Sequence[Column],
        stored_columns: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Combine incoming and stored rows with ``merge_fn`` and upsert the result.

        ``merge_fn`` receives, per incoming key, the aggregates (which must ignore nulls) and a ``stored`` struct with
        the current row's ``stored_columns``, or null for a new key. The incoming rows are scanned more than once.
        """
        stats = self._take_in(incoming_df)
        self._deliver(
            batch_name,
            stats,
            lambda: merge_fn(
                self._beside_stored(incoming_df, stats, aggregates, stored_columns)
            ),
        )

    def add(self, batch_name: str, increments: DataFrame) -> None:
        """Add the non-key columns of ``increments`` to each key's stored totals. Duplicate keys are allowed.

        If the table has a ``<name>_change`` column, it records the batch's delta for ``<name>``. Reusing a batch name
        with different rows is rejected, since rows shared with the first delivery would be double-counted.
        """
        stats = self._take_in(increments)
        if any(
            version.batch == batch_name and version.checksum != stats.checksum
            for version in self._versions
        ):
            raise ReusedBatchError(
                f"Batch {batch_name!r} was added before with other rows; give these a name of their own."
            )
        deltas = {
            name: col(f"{name}_change")
            for name in increments.columns
            if name not in self._keys
        }

        def compute_totals() -> DataFrame:
            sums = [F.sum(name).alias(f"{name}_change") for name in deltas]
            has_changed = reduce(
                operator.or_, [delta != 0 for delta in deltas.values()]
            )
            changed_df = self._beside_stored(
                increments, stats, sums, list(deltas)
            ).filter(has_changed)
            return changed_df.withColumns(
                {
                    name: null_to_zero(f"stored.{name}") + delta
                    for name, delta in deltas.items()
                }
            )

        self._deliver(batch_name, stats, compute_totals)

    def read(self) -> DataFrame:
        """Read the current snapshot. The base version is only filtered, avoiding a shuffle while changes are few."""
        return self._current(self._live_versions())

    def likely_matches(self, batch_df: DataFrame) -> DataFrame:
        """Return all current rows for the batch's keys, reading only their buckets. May include false positives."""
        bucket_ids = self._take_in(batch_df.select(*self._keys)).parts
        return likely_matches(
            self._current(self._live_versions(), bucket_ids), batch_df, self._keys
        )

    def rows_of_batch(self, batch_name: str) -> DataFrame:
        """Return the rows that an applied batch inserted or replaced."""
        return self._scan(
            [version for version in self._versions if version.batch == batch_name]
        ).drop("version", "part")

    def deliveries(self, batch_name: str) -> list[DataFrame]:
        """Return the rows upserted by each delivery of the batch, oldest first."""
        return [
            self._scan([version]).drop("version", "part")
            for version in self._versions
            if version.batch == batch_name
        ]

    def _live_versions(self) -> list[_TableVersion]:
        live_versions = []
        version_number = len(self._versions) - 1
        while version_number >= 0:
            live_versions.insert(0, self._versions[version_number])
            version_number = live_versions[0].since - 1
        return live_versions

    def _scan(
        self, versions: Sequence[_TableVersion], bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        schema = f"{self._schema.toDDL()}, version int, part int"
        if not versions:
            return empty_table(self._spark, schema)
        version_paths = [
            posixpath.join(self._path, f"version={version.number}")
            for version in versions
        ]
        rows = (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*version_paths)
        )
        if bucket_ids is None:
            return rows
        partition_filters = [
            (col("version") == version.number)
            & col("part").isin({bucket_id % version.parts for bucket_id in bucket_ids})
            for version in versions
        ]
        return rows.filter(reduce(operator.or_, partition_filters))

    def _current(
        self, versions: Sequence[_TableVersion], bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        base_df = self._scan(versions[:1], bucket_ids).drop("version", "part")
        if len(versions) < 2:
            return base_df
        changed_df = self._scan(versions[1:], bucket_ids)
        row_struct = struct(*self._schema.names)
        latest_df = (
            changed_df.groupBy(*self._keys)
            .agg(max_by(row_struct, "version").alias("row"))
            .select("row.*")
        )
        changed_keys = changed_df.select(
            *[col(key).alias(f"changed_{key}") for key in self._keys]
        )
        join_condition = [
            col(key).eqNullSafe(col(f"changed_{key}")) for key in self._keys
        ]
        return base_df.join(changed_keys, join_condition, "left_anti").unionByName(
            latest_df
        )

    def _part(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(
                *[col(key).cast(self._schema[key].dataType) for key in self._keys]
            ),
            lit(num_buckets),
        )

    def _take_in(self, incoming_df: DataFrame) -> _BatchStats:
        max_buckets = max(
            (version.parts for version in self._live_versions()), default=1
        )
        hash_sum_expr = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20,0)"))
        row_count, hash_sum, bucket_ids = incoming_df.agg(
            count("*"), hash_sum_expr, collect_set(self._part(max_buckets))
        ).first()
        return _BatchStats(row_count, f"{int(hash_sum or 0) % 2**64:016x}", bucket_ids)

    def _beside_stored(
        self,
        incoming_df: DataFrame,
        stats: _BatchStats,
        aggregates: Sequence[Column],
        stored_columns: Sequence[str],
    ) -> DataFrame:
        """Aggregate incoming rows and attach stored values in one shuffle, pruning stored rows to likely matches first."""
        stored_df = likely_matches(
            self._scan(self._live_versions(), stats.parts), incoming_df, self._keys
        )
        candidates = stored_df.select(
            *self._keys, "version", struct(*stored_columns).alias("stored")
        )
        return (
            incoming_df.withColumn("_is_incoming", lit(True))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy(*self._keys)
            .agg(
                *aggregates,
                max_by("stored", "version").alias("stored"),
                count("_is_incoming").alias("_incoming"),
            )
            .filter(col("_incoming") > 0)
            .drop("_incoming")
        )

    def _deliver(
        self, batch_name: str, stats: _BatchStats, rows: Callable[[], DataFrame]
    ) -> None:
        idempotency_key = (_validate_batch_name(batch_name), stats.checksum)
        version_number = len(self._versions)
        if all(
            (version.batch, version.checksum) != idempotency_key
            for version in self._versions
        ):
            self._store(
                rows(),
                _TableVersion(
                    version_number, version_number, stats.size, *idempotency_key
                ),
            )
            self._fold_if_due()

    def _fold_if_due(self) -> None:
        base_versions = [
            version for version in self._live_versions() if not version.batch
        ]
        versions_to_compact = self._live_versions()[len(base_versions) :]
        if len(versions_to_compact) < self._compact_after:
            return
        while (
            base_versions
            and sum(version.size for version in versions_to_compact)
            >= _REWRITE_THRESHOLD * base_versions[-1].size
        ):
            versions_to_compact.insert(0, base_versions.pop())
        rows = self._current(versions_to_compact)
        self._store(
            rows,
            _TableVersion(
                len(self._versions), versions_to_compact[0].since, rows.count(), "", ""
            ),
        )

    def _store(self, rows: DataFrame, version: _TableVersion) -> None:
        bucketed_df = rows.to(self._schema).withColumn(
            "part", self._part(version.parts)
        )
        if version.parts > 1:
            bucketed_df = bucketed_df.hint("rebalance", "part")
        version_path = posixpath.join(self._path, f"version={version.number}")
        _overwrite_partitions(
            bucketed_df.sortWithinPartitions("part", *self._sort_by),
            version_path,
            ["part"],
        )
        marker_name = "_".join([f"{version.number:010d}", *map(str, version[1:])])
        files.write_marker(
            self._spark, posixpath.join(self._path, "_applied", marker_name)
        )
        self._versions.append(version)


class StaticLookup:
    """A static lookup table that a running job queries by key for each batch.

    The first batch scans the source directly, since a catch-up job may process only one batch. On the second batch
    the table is materialised in buckets by key, and from then on each batch reads only the buckets it needs.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = keys
        self._has_served = False

    def likely_matches(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows for the batch's keys. May include false positives."""
        if self._has_served:
            return self._in_parts.likely_matches(batch_df)
        self._has_served = True
        return likely_matches(self._rows, batch_df, self._keys)

    @cached_property
    def _in_parts(self) -> UpsertTable:
        temp_folder = OutputFolder.fresh(self._rows.sparkSession, "lookup")
        table = UpsertTable(
            temp_folder, "rows", self._rows.schema.toNullable().toDDL(), self._keys
        )
        table.create(self._rows)
        return table
