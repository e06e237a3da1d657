"""Table stores backed by an external database, the Spark catalog or a folder, selected only through configuration."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from numbers import Number

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import DateType, DecimalType, IntegralType

from tenorbook.sources import files
from tenorbook.sources.outputs import (
    OutputFolder,
    UnknownTableError,
    validate_name,
    select_columns,
)

LOCATION_SETTING = "spark.tenorbook.store.location"

# JDBC connection properties and the settings they come from. Spark redacts settings named "password" in its logs.
CONNECTION_SETTINGS = {
    "user": "spark.tenorbook.store.user",
    "password": "spark.tenorbook.store.password",
}

# Matches the "table not found" error messages of common databases.
_NO_SUCH_TABLE = re.compile(
    r"(table|relation)\b.*\b(does not exist|doesn't exist|not found)|table_or_view_not_found|no such table"
    r"|invalid object name",
    re.IGNORECASE,
)

# Types that every database can sort and round-trip through a literal. Columns Spark maps to string may allow neither.
_SPLITTABLE_TYPES = (IntegralType, DecimalType, DateType)


def key_range_predicates(key: str, boundaries: Sequence[object]) -> list[str]:
    """Build SQL predicates that partition a table at the given key values, so each row matches exactly one.

    ``key`` must be a validated or quoted identifier, and the boundaries must ascend in the database's sort order.
    The first predicate matches rows with a null key.
    """
    literals = [_sql_literal(boundary) for boundary in boundaries]
    if not literals:
        return [f"{key} IS NULL", f"{key} IS NOT NULL"]
    bounded_ranges = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(literals)
    ]
    return [
        f"{key} IS NULL",
        f"{key} < {literals[0]}",
        *bounded_ranges,
        f"{key} >= {literals[-1]}",
    ]


def _sql_literal(value: object) -> str:
    text = str(value)
    if isinstance(value, Number):
        return text
    if "\\" in text:
        raise ValueError(
            "A boundary cannot hold a backslash, because databases disagree on what it means."
        )
    return "'" + text.replace("'", "''") + "'"


@dataclass(frozen=True)
class Database:
    """A JDBC table store with the same ``replace`` and ``read`` interface as ``OutputFolder``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not read from that same table."""
        if re.search(
            rf"(?i)JDBCRelation\({re.escape(name)}\)",
            df._jdf.queryExecution().analyzed().toString(),
        ):
            raise ValueError(
                f"Table {name!r} cannot be replaced by rows that are read from it."
            )
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(
            self.url,
            validate_name(name),
            mode="overwrite",
            properties=dict(self.properties),
        )

    def read(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        partition_column: str | None = None,
    ) -> DataFrame:
        """Read a table in parallel, with one task per range of ``partition_column`` (the first column by default).

        That column should be indexed. If nulls or a skewed value would fill several partitions, those rows are split
        further by the table's integer, decimal and date columns. Spark pushes column selection and downstream filters
        down to the database.
        """
        try:
            schema = self._scan(validate_name(name)).schema
        except (Py4JJavaError, PySparkException) as error:
            if _NO_SUCH_TABLE.search(str(error)):
                raise UnknownTableError(
                    f"There is no table {name!r} in the database."
                ) from error
            raise
        key = validate_name(partition_column or schema.names[0])
        secondary_keys = [
            col.name
            for col in schema
            if isinstance(col.dataType, _SPLITTABLE_TYPES) and col.name != key
        ]
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        predicates = self._ranges(
            name,
            [key, *map(dialect.quoteIdentifier, secondary_keys)],
            "1 = 1",
            self.connections,
        )
        return select_columns(self._scan(name, list(predicates)), name, columns)

    def _ranges(
        self, name: str, keys: Sequence[str], base_predicate: str, num_partitions: int
    ) -> Iterator[str]:
        """Yield about ``num_partitions`` predicates that split the rows matching ``base_predicate`` by each key in turn."""
        if num_partitions < 2 or not keys:
            yield base_predicate
            return
        key, *remaining_keys = keys
        tiles_by_lower_bound = Counter(
            self._first_keys(name, key, base_predicate, num_partitions)
        )
        partition_counts = [tiles_by_lower_bound.pop(None, 0), 0]
        boundaries = []
        for lower_bound, tile_count in tiles_by_lower_bound.items():
            if partition_counts[-1] and "\\" not in str(lower_bound):
                boundaries.append(lower_bound)
                partition_counts.append(0)
            partition_counts[-1] += tile_count
        for predicate, partition_count in zip(
            key_range_predicates(key, boundaries), partition_counts, strict=True
        ):
            yield from self._ranges(
                name,
                remaining_keys,
                f"{base_predicate} AND {predicate}",
                partition_count,
            )

    def _first_keys(
        self, name: str, key: str, base_predicate: str, num_partitions: int
    ) -> list[object]:
        """Return the minimum key of each ``NTILE`` group in the database's sort order, or None for an all-null group."""
        ntile_query = f"SELECT {key}, NTILE({num_partitions}) OVER (ORDER BY {key}) AS part_no FROM {name} WHERE {base_predicate}"
        lower_bounds = self._scan(
            f"(SELECT part_no, MIN({key}) AS first_key FROM ({ntile_query}) n GROUP BY part_no) s"
        )
        return [first_key for _, first_key in sorted(lower_bounds.collect())]

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read.option("fetchsize", 10_000)
        return reader.jdbc(
            self.url, relation, predicates=predicates, properties=dict(self.properties)
        )


@dataclass(frozen=True)
class CatalogNamespace:
    """A Spark catalog namespace with the same ``replace`` and ``read`` interface as ``OutputFolder``."""

    spark: SparkSession
    namespace: str

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, using the catalog's default format."""
        df.write.saveAsTable(self._qualified(name), mode="overwrite")

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally selecting only the given columns."""
        if not self.spark.catalog.tableExists(self._qualified(name)):
            raise UnknownTableError(f"There is no table {name!r} in {self.namespace}.")
        return select_columns(self.spark.table(self._qualified(name)), name, columns)

    def _qualified(self, name: str) -> str:
        return validate_name(f"{self.namespace}.{name}")


Store = Database | CatalogNamespace | OutputFolder


@dataclass(frozen=True)
class TrackedTables:
    """A wrapper for any store that tracks which of a job's tables are complete and current, as ``OutputFolder`` does.

    A database cannot report this state, so it is recorded in marker files in the job's output folder.
    """

    store: Store
    outputs: OutputFolder

    def has(self, name: str) -> bool:
        """Return whether the named table has been fully written."""
        return bool(files.read_marker(self.outputs.spark, self._record(name)))

    def mark_stale(self, name: str) -> None:
        """Mark the named table as incomplete until it is rewritten."""
        files.write_marker(self.outputs.spark, self._record(name))

    def replace(
        self, name: str, df: DataFrame, tallies: Mapping[str, Column] | None = None
    ) -> int:
        """Overwrite the table and return its new row count."""
        self.mark_stale(name)
        self.store.replace(name, df)
        row_count, *counts = (
            self.read(name)
            .agg(count("*"), *map(count_if, (tallies or {}).values()))
            .first()
        )
        files.write_marker(
            self.outputs.spark,
            self._record(name),
            json.dumps(dict(zip(tallies or (), counts))),
        )
        return row_count

    def tallies(self, name: str) -> dict[str, int]:
        """Return the counts recorded when the named table was written."""
        return json.loads(files.read_marker(self.outputs.spark, self._record(name)))

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.store.read(name)

    def _record(self, name: str) -> str:
        return f"{self.outputs.claim('stored_tables')}/{validate_name(name)}"


def configured_store(spark: SparkSession) -> Store:
    """Return the store set by ``spark.tenorbook.store.location``: a JDBC URL, ``catalog:<namespace>`` or a folder.

    Defaults to a new folder under the cluster's shared folder.
    """
    location = spark.conf.get(LOCATION_SETTING, None)
    if not location:
        return OutputFolder.fresh(spark, "store")
    if location.startswith("catalog:"):
        return CatalogNamespace(spark, location.removeprefix("catalog:"))
    if location.startswith("jdbc:"):
        properties = {
            name: spark.conf.get(setting, None)
            for name, setting in CONNECTION_SETTINGS.items()
        }
        return Database(
            spark,
            location,
            {name: value for name, value in properties.items() if value is not None},
        )
    return OutputFolder(spark, location)
