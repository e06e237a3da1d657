"""Exact top-k inner product search, computed in tiles that each pair a block of queries with a shard of vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from tenorbook.functions.columns import column
from tenorbook.llm.corpus import store_and_aggregate

# Maximum number of scores that a task holds in memory at once.
_MAX_SCORES_PER_MATMUL = 2**21
_INT64_INFO = np.iinfo(np.int64)


def _is_valid_vector(vector: Column) -> Column:
    """Check that the vector is not null and all its components are finite numbers."""
    return forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any component is null or non-finite."""
    return when(
        _is_valid_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert the vectors to zero-padded matrices of equal width, in the fastest dtype with exact integer products."""
    vectors = [table["vector"].combine_chunks() for table in tables]
    lengths = [pc.list_value_length(arr).to_numpy() for arr in vectors]
    values = [arr.flatten().to_numpy() for arr in vectors]
    width = max(int(arr.max()) for arr in lengths)
    dtype = np.float64
    if values[0].dtype.kind == "i":
        score_bound = width * math.prod(
            max(int(arr.max(initial=0)), -int(arr.min(initial=0))) for arr in values
        )
        dtype = (
            np.float64
            if score_bound < 2**53
            else np.int64 if score_bound < 2**63 else object
        )
    matrices = [np.zeros((len(arr), width), dtype) for arr in lengths]
    for matrix, row_lengths, flat_values in zip(matrices, lengths, values):
        matrix[np.arange(width) < row_lengths[:, None]] = flat_values
    return matrices


def _top_k_indices(
    scores: np.ndarray, is_allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, columns) of each row's top k allowed scores without a full sort. Ties go to the lower column."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(np.where(is_allowed, scores, scores.min()), kth, axis=1)[
        :, kth, None
    ]
    is_selected = (scores >= threshold) & is_allowed
    excess = is_selected.sum(axis=1) - k
    for row in np.flatnonzero(excess > 0):
        tied_columns = np.flatnonzero(
            is_selected[row] & (scores[row] == threshold[row])
        )
        is_selected[row, tied_columns[-excess[row] :]] = False
    return np.nonzero(is_selected)


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.Table]:
    """Yield batches of queries with their top k ``hits`` in one shard."""
    shard = shard.sort_by("id")
    query_matrix, vector_matrix = _to_padded_matrices(queries, shard)
    query_ids = queries["id"].to_numpy()
    vector_ids = shard["id"].to_numpy()
    score_type = shard["vector"].type.value_type
    batch_size = max(1, _MAX_SCORES_PER_MATMUL // len(vector_ids))
    for start in range(0, len(query_ids), batch_size):
        scores = query_matrix[start : start + batch_size] @ vector_matrix.T
        if scores.dtype == object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        is_allowed = (query_ids[start : start + batch_size, None] != vector_ids) | (
            not skip_own_id
        )
        rows, columns = _top_k_indices(scores, is_allowed, k)
        hit_fields = [
            pa.array(scores[rows, columns]).cast(score_type),
            pa.array(vector_ids[columns]),
        ]
        offsets = pa.array(
            np.searchsorted(rows, np.arange(len(scores) + 1)), pa.int32()
        )
        hits = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(hit_fields, ["score", "id"])
        )
        yield queries.slice(start, batch_size).select(
            ["query", "id", "shard"]
        ).append_column("hits", hits)


def _top_k_hits(hits: Column, k: int) -> Column:
    """Return the top k hits by descending score, then ascending id. Bitwise NOT reverses the sort order of the ids."""
    keyed_hits = transform(
        hits, lambda hit: struct(hit["score"], bitwise_not(hit["id"]), hit.alias("hit"))
    )
    return F.slice(sort_array(keyed_hits, asc=False), 1, k)["hit"]


def find_top_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    tile_rows: int = 8_192,
    fan_in: int = 32,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top k matches by inner product: ``query_id``, 1-based ``rank``, ``match_id`` and ``score``.

    Both inputs are split into chunks of about ``tile_rows`` rows, and a task multiplies one chunk of each, so neither
    is broadcast. Each query's per-shard results are then merged, ``fan_in`` at a time. Scores are exact longs, clamped
    to the int64 range, if both inputs hold integers, and doubles otherwise. Ties go to the smaller id.

    Ids must be integers. Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter
    or empty vectors are zero-padded. ``skip_own_id`` excludes every candidate with the same id as the query.
    Duplicate vectors count as separate matches, while queries are deduplicated. A query with fewer than k
    candidates returns them all, and the result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1 or tile_rows < 1 or fan_in < 2:
        raise ValueError("k and tile_rows must be at least 1, and fan_in at least 2.")
    inputs = [
        df.select(column(id_column), column(vector_column)).toDF("id", "vector")
        for df in (queries, vectors)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    value_type = "bigint" if is_integral else "double"
    queries, vectors = (
        df.filter(isnotnull("id") & _is_valid_vector(col("vector"))).select(
            col("id").cast("long"), col("vector").cast(f"array<{value_type}>")
        )
        for df in inputs
    )

    def assign_chunks(df: DataFrame, chunk_column: str) -> tuple[DataFrame, int]:
        stored_df, n_rows = store_and_aggregate(
            df.withColumn("serial", monotonically_increasing_id()), count("*")
        )
        n_chunks = max(1, math.ceil(n_rows / tile_rows))
        return (
            stored_df.withColumn(chunk_column, pmod(F.hash("serial"), lit(n_chunks))),
            n_chunks,
        )

    def replicate_to_tiles(df: DataFrame, chunk_column: str, n_chunks: int):
        return df.withColumn(
            chunk_column, explode(sequence(lit(0), lit(n_chunks - 1)))
        ).groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (block.num_rows and shard.num_rows):
            return pa.table({})
        return pa.concat_tables(_search_tile(block, shard, k, skip_own_id))

    (blocks_df, n_blocks), (shards_df, n_shards) = assign_chunks(
        queries.distinct(), "block"
    ), assign_chunks(vectors, "shard")
    hits_df = (
        replicate_to_tiles(
            blocks_df.withColumnRenamed("serial", "query"), "shard", n_shards
        )
        .cogroup(replicate_to_tiles(shards_df.drop("serial"), "block", n_blocks))
        .applyInArrow(
            search,
            f"query bigint, id bigint, shard int, hits array<struct<score: {value_type}, id: bigint>>",
        )
    )
    while n_shards > 1:
        parent_shard = (col("shard") / fan_in).cast("int").alias("shard")
        hits_df = hits_df.groupBy("query", "id", parent_shard).agg(
            _top_k_hits(flatten(collect_list("hits")), k).alias("hits")
        )
        n_shards = math.ceil(n_shards / fan_in)
    ranked_df = hits_df.select(
        "id", posexplode(_top_k_hits(col("hits"), k)).alias("index", "hit")
    )
    return ranked_df.select("id", col("index") + 1, "hit.id", "hit.score").toDF(
        "query_id", "rank", "match_id", "score"
    )
