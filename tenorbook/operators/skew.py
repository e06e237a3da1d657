"""Hot key detection and skew-aware aggregations and joins."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tenorbook.functions.columns import column
from tenorbook.sources.pruning import fits_broadcast

MIN_BUCKET_ROWS_SETTING = "spark.tenorbook.skew.minPieceRows"
DEFAULT_MIN_BUCKET_ROWS = 5_000

ROWS_PER_TASK_SETTING = "spark.tenorbook.group.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Maximum buckets per table. This bounds the hot key metadata that is collected or broadcast.
MAX_BUCKETS = 16_384
_BUCKETS_PER_PARTITION = 4
_SAMPLES_PER_BUCKET = 12

_SALT = "_salt"


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions only affect how keys are split; distinct keys are never merged."""
    return xxhash64(lit(0), *keys)


def hash_is_in(hash_col: Column, hashes: Iterable[int]) -> Column:
    """Check whether a ``key_hash`` value is in ``hashes``."""
    return hash_col.isin(sorted(set(hashes)))


def get_min_bucket_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is never split."""
    return int(spark.conf.get(MIN_BUCKET_ROWS_SETTING, str(DEFAULT_MIN_BUCKET_ROWS)))


def sample_range_boundaries(
    rows: DataFrame, position: Column, min_piece_rows: int | None = None
) -> list[Row]:
    """Sample range boundaries that split each hot key into buckets of about a quarter of a shuffle partition.

    ``position`` is a struct whose first field, ``key``, is a ``key_hash``. Each result holds that ``key`` and
    the position as ``json``. Keys smaller than a bucket get no boundary. Sampling affects only partitioning,
    never results. ``rows`` is counted and then sampled, so pass a stored table rather than an expensive plan.
    """
    conf = rows.sparkSession.conf
    row_count = rows.count()
    num_buckets = min(
        row_count // (min_piece_rows or get_min_bucket_rows(rows.sparkSession)),
        int(conf.get("spark.sql.shuffle.partitions")) * _BUCKETS_PER_PARTITION,
        MAX_BUCKETS // 2,
    )
    if num_buckets < 2:
        return []
    sampled_rows = (
        rows.select(position.alias("position"))
        .sample(min(1.0, num_buckets * _SAMPLES_PER_BUCKET / row_count), seed=0)
        .orderBy("position")
        .limit(2 * num_buckets * _SAMPLES_PER_BUCKET)
        .select("position.key", to_json("position").alias("json"))
        .collect()
    )
    key_groups = (
        list(group) for _, group in groupby(sampled_rows, lambda row: row.key)
    )
    return [
        boundary
        for group in key_groups
        for boundary in group[_SAMPLES_PER_BUCKET - 1 :: _SAMPLES_PER_BUCKET]
    ]


class HotKeys(NamedTuple):
    """The ``key_hash`` values of keys too large for one task, and the number of salts needed for the largest."""

    hashes: list[int]
    salts: int

    def salts_for(self, keys: Sequence[str]) -> Column:
        """Return the number of salts for the row's key, which is 1 unless the key is hot."""
        return when(hash_is_in(key_hash(keys), self.hashes), self.salts).otherwise(1)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling a stored table."""
    boundary_counts = Counter(
        row.key
        for row in sample_range_boundaries(rows, struct(key_hash(keys).alias("key")))
    )
    return HotKeys(
        sorted(boundary_counts),
        _BUCKETS_PER_PARTITION * (max(boundary_counts.values(), default=0) + 1),
    )


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the task count for stored tables from the configured rows per task, with at least one per core."""
    spark = tables[0].sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    row_count = sum(table.count() for table in tables)
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def repartition_for_grouping(
    rows: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Repartition by key ahead of a high-cardinality aggregation.

    A plain ``groupBy`` runs a partial aggregation in the scan tasks, each of which holds every group it reads.
    After repartitioning, a task holds only its own keys, and aggregations, windows and joins on those keys need
    no further shuffle.

    Only the few hot keys are aggregated map-side. ``pre_aggregate`` must reduce their rows to subtotals that have
    the same columns and produce the same final result. See ``lookup_join`` for ``sample_from``.
    """
    hot_keys = find_hot_keys(rows if sample_from is None else sample_from, keys)
    if hot_keys.hashes:
        is_hot = hash_is_in(key_hash(keys), hot_keys.hashes)
        rows = rows.filter(~is_hot).unionByName(pre_aggregate(rows.filter(is_hot)))
    return rows.repartition(num_partitions, *keys)


def explode_salts(num_salts: Column) -> Column:
    """Return a generator expression that emits one row per salt value."""
    return explode(sequence(lit(0), num_salts - 1))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has one or a few rows per join key.

    A lookup that passes the size check is left for Spark to broadcast. Otherwise, hot keys are salted across
    tasks and only their lookup rows are replicated; null keys are salted like any other. Unlike AQE skew
    join handling, this also works when the lookup is an aggregate, and in streaming jobs.

    Hot keys are detected by sampling ``rows``. If ``rows`` is filtered or joined, pass its stored source table
    as ``sample_from``, so the row count comes from file footers and only the key columns are read.
    The salt is hashed from the ``spread_by`` columns, or from all columns by default.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated lookup rows.")
    keys = list(keys)
    if any(
        rows.schema[key].dataType.simpleString()
        != lookup.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise TypeError(f"The join keys {keys} must have the same types on both sides.")
    hot_keys = (
        None
        if fits_broadcast(lookup)
        else find_hot_keys(rows if sample_from is None else sample_from, keys)
    )
    if hot_keys is None or not hot_keys.hashes:
        return rows.join(lookup, keys, how)

    num_salts = hot_keys.salts_for(keys)
    # The partition id spreads exact duplicates. Unlike a random salt, it is deterministic across task retries.
    salt = pmod(
        F.hash(*map(column, spread_by or rows.columns), spark_partition_id()),
        lit(hot_keys.salts),
    )
    salted = rows.withColumn(_SALT, when(num_salts > 1, salt).otherwise(0))
    return salted.join(
        lookup.withColumn(_SALT, explode_salts(num_salts)), [*keys, _SALT], how
    ).drop(_SALT)


def pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_task: int = 1_000_000,
) -> DataFrame:
    """Perform a many-to-many inner join of two stored tables, salting each key according to its output size."""
    keys = list(keys)
    counts = [
        side.groupBy(*keys).agg(count("*").alias(name))
        for side, name in ((left, "_left"), (right, "_right"))
    ]
    num_salts = least(
        "_left", ceil(col("_left") / pairs_per_task * col("_right"))
    ).cast("int")
    salt_counts = (
        counts[0].join(counts[1], keys).select(*keys, num_salts.alias("_salts"))
    )
    salted = lookup_join(left, salt_counts, keys).withColumn(
        _SALT, pmod(F.hash(*map(column, left.columns)), "_salts")
    )
    replicated = lookup_join(right, salt_counts, keys).withColumn(
        _SALT, explode_salts(col("_salts"))
    )
    # An explicit partition count stops AQE from coalescing small inputs, and the merge hint prevents a broadcast.
    partitioned = salted.repartition(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, _SALT
    )
    return partitioned.join(
        replicated.drop("_salts").hint("merge"), [*keys, _SALT]
    ).drop(_SALT, "_salts")
