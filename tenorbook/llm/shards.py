"""Split a corpus into shards of bounded size and give each shard the corpus-wide counts of its word n-grams.

Counting shuffles about four bytes per distinct n-gram per shard, packed by destination bucket, and returns counts
only for n-grams that occur more than once. A passage found in a third of all documents adds one entry per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    spark_partition_id,
    struct,
)

from tenorbook.llm.corpus import pack, store, store_and_aggregate, text_or_empty

SHARD_BYTES = 2 * 2**20

# Per-row overhead added to the text size, so that a shard of empty texts is also bounded.
_ROW_BYTES = 64
_SHARDS_PER_BUCKET = 3
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_MASK = 2**32 - 1


def mix_hashes(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded, bijective 64-bit mixing function in which each output bit depends on all input bits."""
    mixed = (
        hashes ^ (hashes >> 32) ^ np.uint64(seed * _HASH_BASE % 2**64)
    ) * np.uint64(_HASH_BASE)
    return mixed ^ (mixed >> 29)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    return (
        np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])
        if len(values)
        else np.zeros(1, np.int64)
    )


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive bounds into a binary blob."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def from_blobs(
    blobs: pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary blobs into a flat array of values and the bounds of each blob within it."""
    lengths = pc.binary_length(blobs).to_numpy() // np.dtype(dtype).itemsize
    return (
        np.frombuffer(b"".join(blobs.to_numpy()), dtype),
        np.r_[0, np.cumsum(lengths)],
    )


class TokenisedTexts:
    """A flat array of the words in a batch of texts. Text i spans ``bounds[i]`` up to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.spellings = word_lists.flatten().cast(pa.binary())
        self.bounds = np.r_[
            0, np.cumsum(pc.list_value_length(word_lists).fill_null(0).to_numpy())
        ]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.spellings)
        )

    def ngram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit rolling hash of the n-gram starting at each word, truncated at the end of its text."""
        encoded = self.spellings.dictionary_encode()
        n_words = len(self.spellings)
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(n_words, _HASH_BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        ngram_sums = (
            prefix_sums[np.arange(n_words) + np.minimum(self.remaining(), n)]
            - prefix_sums[:-1]
        )
        return mix_hashes(
            ngram_sums
            * np.full(n_words, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()
        )


@dataclass(frozen=True)
class ShardedCorpus:
    """A materialised corpus. Each shard holds about ``shard_bytes`` of text, plus at most one longer document."""

    rows: DataFrame
    """Each input ``row`` with a unique ``row_no`` and its ``shard``."""
    text_column: str
    shard_bytes: int
    count: int
    """Approximate number of full shards."""

    def texts(self, *columns: str) -> DataFrame:
        """Select ``shard``, ``row_no`` and ``text``, plus any named input columns in a ``carried`` struct."""
        row = col("row")
        passthrough = (
            [struct(*[row[name].alias(name) for name in columns]).alias("carried")]
            if columns
            else []
        )
        return self.rows.select(
            "shard",
            "row_no",
            row[self.text_column].cast("string").alias("text"),
            *passthrough,
        )


def shard_documents(
    documents: DataFrame, text_column: str, shard_bytes: int
) -> ShardedCorpus:
    """Assign row ids and shard each partition without a shuffle. The result is materialised to keep the ids stable."""

    @arrow_udf("long")
    def assign_local_shard(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_seen = 0
        for sizes in batches:
            offsets = np.cumsum(np.r_[bytes_seen, sizes.to_numpy()])
            bytes_seen = offsets[-1]
            yield pa.array(offsets[:-1] // shard_bytes)

    size = octet_length(text_or_empty(text_column)).cast("long") + _ROW_BYTES
    numbered_df = pack(
        documents,
        row_no=monotonically_increasing_id(),
        partition=spark_partition_id(),
        size=size,
    )
    shard = shiftleft(
        col("partition").cast("long"), 32
    ) + assign_local_shard.asNondeterministic()("size")
    sharded_df, total_bytes = store_and_aggregate(
        numbered_df.select("row", "row_no", shard.alias("shard"), "size"), F.sum("size")
    )
    return ShardedCorpus(
        sharded_df.drop("size"),
        text_column,
        shard_bytes,
        max(1, math.ceil(total_bytes / shard_bytes)),
    )


def _compute_ngram_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build an aggregation key from each hash: its bucket in the high 32 bits, followed by the hash's low 32 bits."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32 << 32) | (hashes & _LOW_32_MASK)


class NgramCounts:
    """Corpus-wide counts for the n-grams in one shard.

    N-grams whose keys collide are counted together, so a count is never an underestimate, a count of 1 is exact,
    and an n-gram has the same result in every shard.
    """

    def __init__(self, counts_table: pa.Table, n_buckets: int) -> None:
        tags, bounds = from_blobs(counts_table["tags"], np.uint32)
        self._keys = (
            np.repeat(
                counts_table["bucket"].to_numpy().astype(np.uint64), np.diff(bounds)
            )
            << 32
            | tags
        )
        self._counts = np.r_[from_blobs(counts_table["counts"], np.uint32)[0], 1]
        self._first_shards = np.r_[
            from_blobs(counts_table["first_shards"], np.int64)[0], -1
        ]
        self._n_buckets = n_buckets

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's count and the first shard that contains it (-1 for unique n-grams)."""
        positions = pc.index_in(
            pa.array(_compute_ngram_keys(hashes, self._n_buckets)), pa.array(self._keys)
        )
        indices = positions.fill_null(len(self._keys)).to_numpy()
        return self._counts[indices], self._first_shards[indices]


def _count_ngrams(
    shards: ShardedCorpus, hash_ngrams: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> DataFrame:
    """Return the ``tags``, ``counts`` and ``first_shards`` of repeated n-grams for each ``shard`` and ``bucket``."""

    def count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            shard_bounds = find_run_boundaries(shard_ids)
            for start, end in zip(shard_bounds, shard_bounds[1:]):
                keys = np.sort(
                    _compute_ngram_keys(
                        hash_ngrams(batch["text"][start:end]), n_buckets
                    )
                )
                run_bounds = find_run_boundaries(keys)
                keys = keys[run_bounds[:-1]]
                bucket_bounds = find_run_boundaries(keys >> 32)
                yield pa.record_batch(
                    {
                        "shard": np.full(len(bucket_bounds) - 1, shard_ids[start]),
                        "bucket": (keys[bucket_bounds[:-1]] >> 32).astype(np.int32),
                        "tags": to_blobs(keys.astype(np.uint32), bucket_bounds),
                        "counts": to_blobs(
                            np.diff(run_bounds).astype(np.uint32), bucket_bounds
                        ),
                    }
                )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("shard")
        tags, bounds = from_blobs(bucket["tags"], np.uint32)
        source_rows = np.repeat(np.arange(bucket.num_rows), np.diff(bounds))
        order = (
            np.sort(
                tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
            )
        ).astype(np.uint32)
        run_bounds = find_run_boundaries(tags[order])
        run_ids = np.empty(len(tags), np.int32)
        run_ids[order] = np.repeat(np.arange(len(run_bounds) - 1), np.diff(run_bounds))
        totals = np.add.reduceat(
            from_blobs(bucket["counts"], np.uint32)[0][order],
            run_bounds[:-1],
            dtype=np.int64,
        )
        repeated_indices = np.flatnonzero((totals > 1)[run_ids])
        run_ids, bounds = run_ids[repeated_indices], find_run_boundaries(
            source_rows[repeated_indices]
        )
        return pa.table(
            {
                **{
                    name: bucket[name].take(source_rows[repeated_indices[bounds[:-1]]])
                    for name in ("shard", "bucket")
                },
                "tags": to_blobs(tags[repeated_indices], bounds),
                "counts": to_blobs(
                    totals[run_ids].clip(max=_LOW_32_MASK).astype(np.uint32), bounds
                ),
                "first_shards": to_blobs(
                    bucket["shard"].to_numpy()[source_rows[order[run_bounds[run_ids]]]],
                    bounds,
                ),
            }
        )

    schema = "shard long, bucket int, tags binary, counts binary"
    partial_counts_df = (
        shards.texts().drop("row_no").mapInArrow(count_per_shard, schema)
    )
    return store(
        partial_counts_df.groupBy("bucket").applyInArrow(
            merge_counts, f"{schema}, first_shards binary"
        )
    )


def map_with_ngram_counts(
    shards: ShardedCorpus,
    hash_ngrams: Callable[[pa.Array], np.ndarray],
    func: Callable[[pa.Table, NgramCounts], pa.Table],
    schema: str,
    *passthrough_columns: str,
) -> DataFrame:
    """Count the hashes from ``hash_ngrams`` across the corpus, then apply ``func`` to each shard and its counts."""
    n_buckets = math.ceil(shards.count / _SHARDS_PER_BUCKET)

    def process_shard(shard: pa.Table, counts_table: pa.Table) -> pa.Table:
        return func(shard, NgramCounts(counts_table, n_buckets))

    counts_df = _count_ngrams(shards, hash_ngrams, n_buckets)
    return (
        shards.texts(*passthrough_columns)
        .groupBy("shard")
        .cogroup(counts_df.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )
