"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global ordering of shingles, two sets that meet the threshold share a shingle within short prefixes of
both. This holds for every ordering, so the filters can be intersected (Rong et al., 2013). The first ordering
generates the candidates and puts rare shingles first, which keeps boilerplate out of most prefixes. The others are
hash orderings that prune the candidates before the full sets are compared.

Candidate pairs are never materialised. Each prefix shingle picks one set containing it as its *hub*, and a set is
shuffled once to each of its few hubs, which co-locates it with all its candidates. Hubs with many members are split
into tiles of bounded size. Two sets that meet the threshold form a *link*, an edge in the similarity graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from tenorbook.functions.columns import column
from tenorbook.llm.corpus import nulls_last_key, store, store_and_aggregate, unpack
from tenorbook.llm.shards import (
    SHARD_BYTES,
    NgramCounts,
    ShardedCorpus,
    TokenisedTexts,
    shard_documents,
    map_with_ngram_counts,
    find_run_boundaries,
    mix_hashes,
)
from tenorbook.operators.graph import connected_components
from tenorbook.operators.skew import lookup_join

# Minimum weight of a set, in shingles. This bounds the number of sets in a tile as well as their total size.
_MIN_WEIGHT = 512

_PROFILE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "in_prefix": pa.binary(),
        "rarest": pa.list_(pa.int64()),
        "centrality": pa.float64(),
    }
)
_EDGE_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("source", "target", "n_common", "n_either")}
)
_DEGREE_SCHEMA = pa.schema({"node": pa.int64(), "n_links": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and tuning options for the similarity join. Only the first two fields affect results."""

    threshold: float = 0.8
    shingle_words: int = 5
    orders: int = 3
    shard_bytes: int = 2 * SHARD_BYTES
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words >= 1
            and 1 <= self.orders <= 8
        ):
            raise ValueError(
                "The threshold lies in (0, 1], a shingle has words, and there are 1 to 8 orders."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so floating-point error cannot exclude pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    tokens = TokenisedTexts(pc.ascii_lower(texts))
    hashes = tokens.ngram_hashes(shingle_words)
    sets = []
    for start, end in zip(tokens.bounds, tokens.bounds[1:]):
        shingles = np.sort(
            hashes[start : max(end - shingle_words + 1, min(start + 1, end))]
        )
        sets.append(shingles[find_run_boundaries(shingles)[:-1]])
    return sets


def _build_prefix_profile(
    shingles: np.ndarray, counts: np.ndarray, ratio: Fraction, orders: int
) -> dict:
    """Build a set's prefix filter profile, or return an empty dict if it shares too few shingles to have a match.

    Shingles unique to this set sort first in every ordering and match nothing, so only shared ones are kept. Bit i
    of ``in_prefix`` indicates whether a shingle is in the prefix under ordering i.
    """
    shared = shingles[counts > 1]
    counts = counts[counts > 1]
    prefix_length = len(shared) - math.ceil(ratio * len(shingles)) + 1
    if prefix_length < 1 or not len(shared):
        return {}
    in_prefix = np.zeros(len(shared), np.uint8)
    for order in range(orders):
        sort_keys = mix_hashes(shared, order) if order else counts
        in_prefix[np.argsort(sort_keys, kind="stable")[:prefix_length]] |= 1 << order
    return {
        "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
        "shingles": shared.tobytes(),
        "in_prefix": in_prefix.tobytes(),
        "rarest": shared[in_prefix & 1 > 0].view(np.int64),
        "centrality": np.log(counts).sum() / math.sqrt(len(shingles)),
    }


def _build_profiles(
    shards: ShardedCorpus, similarity: SimilarityConfig, id_column: str
) -> DataFrame:
    """Return each row's ``id`` and set ``size``, plus its prefix profile if it could have a match."""

    def extract_shingles(texts: pa.Array) -> np.ndarray:
        return np.concatenate(_build_shingle_sets(texts, similarity.shingle_words))

    def build_shard_profiles(shard: pa.Table, ngram_counts: NgramCounts) -> pa.Table:
        sets = _build_shingle_sets(
            shard["text"].combine_chunks(), similarity.shingle_words
        )
        ratio = similarity.ratio
        sizes = np.array([len(shingles) for shingles in sets])
        counts = np.split(
            ngram_counts.look_up(np.concatenate(sets))[0], np.cumsum(sizes)
        )
        records = [
            _build_prefix_profile(*pair, ratio, similarity.orders)
            for pair in zip(sets, counts)
        ]
        profiles = pa.Table.from_pylist(records, _PROFILE_SCHEMA)
        base_columns = {
            "row_no": shard["row_no"],
            "carried": shard["carried"],
            "size": sizes,
        }
        return pa.table(
            {**base_columns, **dict(zip(profiles.column_names, profiles.columns))}
        )

    schema = (
        f"row_no long, {shards.texts(id_column).select('carried').schema.toNullable().toDDL()}, size long, "
        "digest binary, shingles binary, in_prefix binary, rarest array<long>, centrality double"
    )
    profiled = map_with_ngram_counts(
        shards, extract_shingles, build_shard_profiles, schema, id_column
    )
    return store(profiled.withColumn("id", col("carried")[id_column]).drop("carried"))


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate identical sets into one ``node`` with a count of ``copies``, so each is compared only once."""
    aggs = [
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("size", *_PROFILE_SCHEMA.names[1:])),
    ]
    return store(
        profiles.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("row_no").alias("node"), *aggs)
    )


def _assign_hubs(sets: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``hub`` per shared prefix shingle: the most central node in its posting list."""
    weight = greatest("size", lit(_MIN_WEIGHT)).alias("weight")
    postings = sets.select(
        "node", weight, "centrality", explode("rarest").alias("shingle")
    )
    hubs = (
        postings.groupBy("shingle")
        .agg(max_by("node", "centrality").alias("hub"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return store(
        lookup_join(postings, store(hubs), ["shingle"])
        .select("hub", "node", "weight")
        .distinct()
    )


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the size of the probe's intersection with each candidate. All sets must be sorted and non-empty."""
    probe_set = sets[probe]
    candidate_sets = [sets[candidate] for candidate in candidates.tolist()]
    flattened = np.concatenate(candidate_sets)
    is_shared = (
        probe_set[np.searchsorted(probe_set, flattened).clip(max=len(probe_set) - 1)]
        == flattened
    )
    return np.add.reduceat(
        is_shared, np.cumsum([0, *map(len, candidate_sets[:-1])]), dtype=np.int64
    )


def _find_tile_matches(
    tile: pa.Table,
    similarity: SimilarityConfig,
    candidate_filter: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each probe, its matches that pass ``candidate_filter``, and their intersection and union sizes.

    A probe is compared with the other block, or with its own in a single-block tile. Each pair is compared once.
    """
    sizes = tile["size"].to_numpy()
    blocks = tile["block"].to_numpy()
    sets = [np.frombuffer(blob, np.uint64) for blob in tile["shingles"].to_pylist()]
    masks = [np.frombuffer(blob, np.uint8) for blob in tile["in_prefix"].to_pylist()]
    prefixes = [
        [s[mask >> order & 1 > 0] for s, mask in zip(sets, masks)]
        for order in range(similarity.orders)
    ]
    n_shared = np.array([len(s) for s in sets])
    is_probed = np.zeros(len(sets), bool)
    is_single_block = tile["low"][0] == tile["high"][0]
    ratio = similarity.ratio

    def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return overlaps * ratio.denominator >= (size_sums - overlaps) * ratio.numerator

    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_probed[probe] = True
        is_candidate = ~is_probed & (is_single_block | (blocks != blocks[probe]))
        max_overlaps = np.minimum(n_shared, n_shared[probe])
        indices = np.flatnonzero(
            is_candidate & meets_threshold(max_overlaps, sizes + sizes[probe])
        )
        indices = indices[candidate_filter(probe, indices)] if len(indices) else indices
        for prefix_sets in prefixes:
            indices = (
                indices[_compute_intersection_sizes(prefix_sets, probe, indices) > 0]
                if len(indices)
                else indices
            )
        if not len(indices):
            continue
        overlaps, size_sums = (
            _compute_intersection_sizes(sets, probe, indices),
            sizes[indices] + sizes[probe],
        )
        is_match = meets_threshold(overlaps, size_sums)
        yield probe, indices[is_match], overlaps[is_match], (size_sums - overlaps)[
            is_match
        ]


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> Iterator[dict]:
    """Yield edges from the tile's probes to matching sets in a different ``group``."""
    nodes = tile["node"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    for probe, *matches in _find_tile_matches(
        tile, similarity, lambda i, candidates: groups[candidates] != groups[i]
    ):
        for target, intersection_size, union_size in zip(*matches):
            if groups[target] != groups[probe]:
                yield dict(
                    zip(
                        _EDGE_SCHEMA.names,
                        (nodes[probe], nodes[target], intersection_size, union_size),
                    )
                )
                if spanning:
                    groups[groups == groups[target]] = groups[probe]


def _compute_tile_degrees(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Count the rows each set matches in the tile. Pairs that share several hubs count only at the lowest hub id."""
    hubs = [np.array(node_hubs, np.int64) for node_hubs in tile["hubs"].to_pylist()]
    hubs_up_to_current = [
        node_hubs[node_hubs <= hub]
        for node_hubs, hub in zip(hubs, tile["hub"].to_numpy())
    ]
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)

    def is_first_shared_hub(probe: int, candidates: np.ndarray) -> np.ndarray:
        return _compute_intersection_sizes(hubs_up_to_current, probe, candidates) == 1

    for probe, matches, _, _ in _find_tile_matches(
        tile, similarity, is_first_shared_hub
    ):
        n_links[probe] += copies[matches].sum()
        n_links[matches] += copies[probe]
    return pa.table([tile["node"], n_links], schema=_DEGREE_SCHEMA).filter(n_links > 0)


def _build_tiles(
    members: DataFrame, is_probe: Column, sets: DataFrame, similarity: SimilarityConfig
) -> GroupedData:
    """Join each hub's members to their shingle sets and group them into tiles.

    Members are hash-partitioned into blocks, with probes in the first few. A tile pairs a probe block with itself
    or any other block.
    """
    members = members.withColumn("is_probe", is_probe)

    def count_blocks(weight: Column) -> Column:
        return ceil(F.sum(weight) / similarity.block_shingles).cast("int")

    block_counts = members.groupBy("hub").agg(
        count_blocks(col("weight")).alias("blocks"),
        count_blocks(when(col("is_probe"), col("weight"))).alias("probe_blocks"),
    )
    blocks = col("blocks")
    probe_blocks = col("probe_blocks")
    n_partners = when(col("block") < probe_blocks, blocks).otherwise(probe_blocks)
    joined = lookup_join(members, block_counts.filter(probe_blocks > 0), ["hub"]).join(
        sets.select("node", "size", "shingles", "in_prefix"), "node"
    )
    tiles = (
        joined.withColumn(
            "block",
            pmod(F.hash("node"), when(col("is_probe"), probe_blocks).otherwise(blocks)),
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    return tiles.groupBy("hub", "low", "high")


def _links(
    members: DataFrame,
    is_probe: Column,
    sets: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Return verified edges from each hub's probes to its members in a different ``group``.

    With ``spanning``, each tile skips edges between sets that it has already connected.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_find_tile_edges(tile, similarity, spanning)), _EDGE_SCHEMA
        )

    schema = ", ".join(f"{name} long" for name in _EDGE_SCHEMA.names)
    return _build_tiles(members, is_probe, sets, similarity).applyInArrow(
        find_edges, schema
    )


def _compute_degrees(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the per-row ``n_links`` of each ``node``: its other copies plus all copies of every matching set."""
    hubs = members.groupBy("node", "weight").agg(
        sort_array(collect_list("hub")).alias("hubs")
    )
    members = store(
        hubs.join(sets.select("node", "copies"), "node").withColumn(
            "hub", explode("hubs")
        )
    )

    def count_edges(tile: pa.Table) -> pa.Table:
        return _compute_tile_degrees(tile, similarity)

    degrees = _build_tiles(members, lit(True), sets, similarity).applyInArrow(
        count_edges, "node long, n_links long"
    )
    counts = degrees.union(sets.select("node", col("copies") - 1))
    return store(counts.groupBy("node").agg(F.sum("n_links").alias("n_links")))


def _with_group(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (
        nodes.join(components, "node", "left")
        .withColumn("group", coalesce("component", "node"))
        .drop("component")
    )


def _find_connected_components(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge.

    Comparing each hub with its members connects a cluster of near duplicates in linear time. After that, only members
    outside their hub's largest component can merge components, so these are compared with all the other members.
    """
    is_hub = col("node") == col("hub")
    hub_edges = store(
        _links(
            members.withColumn("group", col("node")),
            is_hub,
            sets,
            similarity,
            spanning=True,
        )
    )
    components = connected_components(hub_edges)
    members = store(_with_group(members.filter(~is_hub), components))
    group_sizes = members.groupBy("hub", "group").agg(F.sum("weight").alias("weight"))
    largest = group_sizes.groupBy("hub").agg(
        F.max(struct("weight", "group"))["group"].alias("main"), count("*")
    )
    unresolved = store(
        lookup_join(
            members,
            largest.toDF("hub", "main", "groups").filter(col("groups") > 1),
            ["hub"],
        )
    )
    cross_edges = _links(
        unresolved, col("group") != col("main"), sets, similarity, spanning=True
    )
    cross_edges, n_cross_edges = store_and_aggregate(cross_edges, count("*"))
    return (
        connected_components(hub_edges.unionByName(cross_edges))
        if n_cross_edges
        else components
    )


def _with_group_representative(
    documents: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    count_links: bool = False,
) -> DataFrame:
    """Return each packed ``row`` with its set ``size``, the ``first`` id of its group, and an ``is_first`` flag.

    With ``count_links``, also add ``n_links``.
    """
    shards = shard_documents(documents, text_column, similarity.shard_bytes)
    profiles = _build_profiles(shards, similarity, id_column)
    sets = _deduplicate_sets(profiles)
    members, count_columns = _assign_hubs(sets), []
    set_groups = _with_group(
        sets.select("digest", "node"),
        _find_connected_components(members, sets, similarity),
    )
    if count_links:
        set_groups = set_groups.join(
            _compute_degrees(members, sets, similarity), "node"
        )
        count_columns = [coalesce("n_links", lit(0)).alias("n_links")]
    candidates = profiles.filter(isnotnull("digest")).select("row_no", "id", "digest")
    grouped = store(
        lookup_join(candidates, set_groups, ["digest"]).select(
            "row_no", "id", "group", *count_columns
        )
    )
    sort_key = nulls_last_key(col("id"), col("row_no"))
    with_first_key = lookup_join(
        grouped, grouped.groupBy("group").agg(F.min(sort_key).alias("first")), ["group"]
    )
    first_key = coalesce("first", sort_key)
    is_first = first_key["row_no"] == col("row_no")
    assignments = (
        profiles.select("row_no", "id", "size")
        .join(with_first_key.drop("id", "group"), "row_no", "left")
        .select(
            "row_no",
            "size",
            first_key["id"].alias("first"),
            is_first.alias("is_first"),
            *count_columns,
        )
    )
    return shards.rows.join(assignments, "row_no")


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into the connected components of their similarity graph.

    Each text is represented by its set of ``shingle_words``-word shingles, ASCII-lowercased and hashed to 64 bits. A
    shorter text is a single shingle. Two texts match if their Jaccard similarity is at least ``threshold``.

    Every row is returned with ``n_shingles``, ``n_links`` (the number of other rows it matches, which requires
    verifying every pair in a near-duplicate cluster), ``component_id`` (the smallest id in its group) and ``is_first``
    (true for exactly one row per group, which has that id). These overwrite columns of the same names; other columns
    pass through. Null and empty texts match nothing. Null ids sort last, so a group's id is null only if all its ids
    are. Each row is a separate document, so duplicate rows match each other. Empty input returns an empty DataFrame.
    """
    output_columns = {
        "n_shingles": col("size"),
        "component_id": col("first"),
        "is_first": col("is_first"),
    }
    grouped = _with_group_representative(
        documents, similarity, id_column, text_column, count_links=True
    )
    return unpack(grouped, {**output_columns, "n_links": col("n_links")})


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the first row of each ``group_near_duplicates`` group, with only the input columns."""
    return unpack(
        _with_group_representative(
            documents, similarity, id_column, text_column
        ).filter("is_first")
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each matching pair as ``first_id``, ``second_id`` and ``jaccard``.

    Texts match as in ``group_near_duplicates``. Documents with identical sets are not expanded into all pairs. The
    one with the smallest id represents them in all matches, and the others are paired only with it, at similarity 1.
    """
    texts = documents.select(column(id_column), column(text_column))
    profiles = _build_profiles(
        shard_documents(texts, text_column, similarity.shard_bytes),
        similarity,
        id_column,
    )
    sets = _deduplicate_sets(profiles)
    candidates = profiles.filter(isnotnull("digest")).select("digest", "id", "row_no")
    first_keys = store(
        candidates.groupBy("digest").agg(
            F.min(nulls_last_key(col("id"), col("row_no"))).alias("first")
        )
    )
    duplicates = lookup_join(candidates, first_keys, ["digest"]).filter(
        col("row_no") != col("first.row_no")
    )
    members = _assign_hubs(sets).withColumn("group", col("node"))
    edges = stored_edges = store(
        _links(members, lit(True), sets, similarity, spanning=False)
    )
    node_keys = store(sets.join(first_keys, "digest").select("node", "first"))
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges,
            node_keys.toDF(endpoint, f"{endpoint}_key"),
            [endpoint],
            sample_from=stored_edges,
        )
    keys = ("source_key", "target_key")
    ordered_pairs = edges.select(
        least(*keys), greatest(*keys), col("n_common") / col("n_either")
    ).distinct()
    id_pairs = ordered_pairs.toDF("first", "second", "jaccard").select(
        "first.id", "second.id", "jaccard"
    )
    return id_pairs.union(duplicates.select("first.id", "id", lit(1.0))).toDF(
        "first_id", "second_id", "jaccard"
    )
