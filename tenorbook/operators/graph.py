"""Join-based graph algorithms whose iteration count is logarithmic in the length of a chain.

Each iteration is materialised to shared storage, which truncates the query plan and limits recomputation
after an executor failure to one iteration. High-degree nodes are salted by ``lookup_join``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from tenorbook.functions.numbers import null_to_zero
from tenorbook.operators.skew import lookup_join
from tenorbook.sources.pruning import likely_matches
from tenorbook.sources.workspace import materialise, materialise_and_count

# Maximum number of edges a task holds in memory at once.
EDGES_PER_CHUNK = 1_000_000

# A search that needs more iterations than this indicates a sparse, high-diameter graph, where contraction pays off.
_PASSES_BEFORE_CONTRACTION = 6


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


@dataclass(frozen=True)
class Ancestry:
    """Roots and ancestor jump tables of a parent-child hierarchy."""

    roots: DataFrame
    """``root`` and depth (``steps``) of each ``node`` that has a parent; both are null in or below a cycle."""
    jumps: list[DataFrame]
    """The k-th table maps each ``node`` to its ``ancestor`` exactly 2**k levels up, if there is one."""


def resolve_ancestry(parents: DataFrame) -> Ancestry:
    """Resolve the root of each ``node`` by pointer jumping along ``parent``. Expects one row per node.

    Each iteration resolves at least one node as long as any unresolved node has a root. If an iteration makes
    no progress, the remaining nodes are in or below a cycle.
    """
    node = col("node")
    ancestor = col("ancestor")
    steps = col("steps")
    is_resolved = col("arrived")
    pending, pending_count = materialise_and_count(
        parents.select(
            node,
            col("parent").alias("ancestor"),
            lit(1).alias("steps"),
            lit(False).alias("arrived"),
        )
    )
    resolved, jumps = [], []
    while pending_count:
        jumps.append(pending.select(node, ancestor))
        all_nodes = _union_all([pending, *resolved])
        next_hops = all_nodes.select(
            node.alias("via"), struct(ancestor, steps, is_resolved).alias("onward")
        )
        pending = pending.withColumnRenamed("ancestor", "via")
        updated = lookup_join(
            pending, likely_matches(next_hops, pending, ["via"]), ["via"], "left"
        ).select(
            node,
            coalesce("onward.ancestor", "via").alias("ancestor"),
            (steps + null_to_zero("onward.steps")).alias("steps"),
            coalesce("onward.arrived", lit(True)).alias("arrived"),
        )
        updated, new_pending_count = materialise_and_count(updated, ~is_resolved)
        pending = updated.filter(~is_resolved)
        if new_pending_count == pending_count:
            jumps.pop()
            break
        resolved.append(updated.filter(is_resolved))
        pending_count = new_pending_count
    roots = _union_all([pending, *resolved]).select(
        node,
        when(is_resolved, ancestor).alias("root"),
        when(is_resolved, steps).alias("steps"),
    )
    return Ancestry(roots, jumps)


def subtree_totals(weights: DataFrame, ancestry: Ancestry) -> DataFrame:
    """Sum ``weight`` over each ``node`` and its descendants. ``weights`` must exclude nodes in or below a cycle.

    After k iterations a node holds the sum of the weights fewer than 2**k levels below it, and propagates that sum
    to its ancestor 2**k levels up. This avoids building the transitive closure.
    """
    total_weight = (
        F.sum("weight").cast(weights.schema["weight"].dataType).alias("weight")
    )
    partial_sums = [weights]
    for jump in ancestry.jumps:
        propagated = (
            _union_all(partial_sums)
            .join(jump, "node")
            .groupBy(col("ancestor").alias("node"))
            .agg(total_weight)
        )
        partial_sums.append(materialise(propagated))
    return _union_all(partial_sums).groupBy("node").agg(total_weight)


def _label_local_components(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Within each chunk of edges, label each ``node`` with a ``leader``: the lowest-hash node in its component."""

    def label_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sources, targets, source_ranks, target_ranks = pa.Table.from_batches(
            chunk
        ).columns
        endpoints = (
            pa.chunked_array(sources.chunks + targets.chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate([source_ranks, target_ranks])
        rank_order = np.argsort(ranks)
        left, right = np.split(np.argsort(rank_order)[endpoints.indices], 2)
        leader = np.arange(len(ranks))
        while (left != right).any():
            np.minimum.at(leader, np.maximum(left, right), np.minimum(left, right))
            while (leader != leader[leader]).any():
                leader = leader[leader]
            left, right = leader[left], leader[right]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.table({"node": nodes, "leader": nodes.take(leader)}).to_batches(
            10_000
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, chunk_size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                batch_slice = batch.slice(start, edges_per_chunk)
                if chunk_size + batch_slice.num_rows > edges_per_chunk:
                    yield from label_chunk(chunk)
                    chunk, chunk_size = [], 0
                chunk.append(batch_slice)
                chunk_size += batch_slice.num_rows
        if chunk:
            yield from label_chunk(chunk)

    node_type = edges.schema["source"].dataType.simpleString()
    ranks = [
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("source", "target")
    ]
    return edges.select("source", "target", *ranks).mapInArrow(
        label_partition, f"node {node_type}, leader {node_type}"
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that shares an edge (``source``, ``target``) with another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the lowest-hash node
    in its neighbourhood, and nodes with the same label are merged. Direct neighbours are enough to shrink any graph
    by a constant factor per iteration. Here the neighbourhood is the node's component within a task's chunk of edges,
    which also avoids a long tail of iterations over an almost fully contracted graph.
    """
    source, target = col("source"), col("target")

    def normalise_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
        canonical = pairs.filter(source != target).select(
            least(source, target), greatest(source, target)
        )
        return materialise_and_count(canonical.toDF("source", "target").distinct())

    edges, edge_count = normalise_edges(edges)
    mappings = []
    while edge_count:
        seed = len(mappings)
        min_leader = min_by("leader", xxhash64(lit(seed), "leader")).alias("component")
        mapping = materialise(
            _label_local_components(edges, seed, edges_per_chunk)
            .groupBy("node")
            .agg(min_leader)
        )
        mappings.append(mapping)
        relabelled = edges
        for endpoint in ("source", "target"):
            relabelled = lookup_join(
                relabelled,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                sample_from=edges,
            )
        edges, edge_count = normalise_edges(
            relabelled.select("new_source", "new_target").toDF("source", "target")
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("component", "merged_into"), ["component"], "left"
        )
        labels = materialise(
            joined.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _propagate_candidates(paths: DataFrame, reached: DataFrame) -> DataFrame:
    """Return a candidate ``hops`` and ``origin`` for the end ``node`` of each path whose ``root`` has been reached."""
    joined = lookup_join(paths, reached.withColumnRenamed("node", "root"), ["root"])
    return joined.select("node", (col("hops") + col("steps")).alias("hops"), "origin")


def _select_best_candidates(
    candidates: Iterable[DataFrame], *tie_breakers: str
) -> DataFrame:
    best = F.min(struct("hops", "origin", *tie_breakers)).alias("best")
    return _union_all(candidates).groupBy("node").agg(best).select("node", "best.*")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.filter(col("root") != col("node"))
        .groupBy("root", "node")
        .agg(F.min("steps").alias("steps"))
    )


def _paths_from_junctions(edges: DataFrame) -> DataFrame:
    """For each edge, return the path to its target ``node`` from the nearest upstream junction (``root``).

    A shortest path never backtracks, so an edge extends another if that is the only edge into its source, ignoring
    its own reverse. Pointer jumping along these links collapses trees and both one-way and bidirectional chains.
    """
    source = col("source")
    target = col("target")
    in_degree = col("ways")
    incoming = edges.groupBy(target).agg(
        count("*"), array_distinct(array(F.min(source), F.max(source)))
    )
    predecessors = array_remove("sources", target)
    linked_edges = materialise(
        lookup_join(
            edges, incoming.toDF("source", "ways", "sources"), ["source"], "left"
        ).select(
            source,
            target,
            when((in_degree <= 2) & (size(predecessors) == 1), predecessors[0]).alias(
                "previous"
            ),
        )
    )
    parents = linked_edges.filter(isnotnull("previous")).select(
        struct(source, target).alias("node"),
        struct(col("previous").alias("source"), source.alias("target")).alias("parent"),
    )
    chained_paths = resolve_ancestry(parents).roots.select(
        "root.source", "node.target", col("steps") + 1
    )
    first_edges = linked_edges.filter(isnull("previous")).select(source, target, lit(1))
    return materialise(
        _keep_shortest_paths(
            chained_paths.union(first_edges).toDF("root", "node", "steps")
        )
    )


def _contract_low_degree_nodes(
    paths: DataFrame, updates: Sequence[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Contract an independent set of nodes of degree three or less, which never increases the number of adjacent pairs.

    Returns the remaining paths, with shortcuts replacing contracted nodes, and the paths into those nodes. A node is
    contracted if its hash is lower than that of every eligible neighbour. Paths into settled nodes, whose distance
    is at most the frontier's minimum, cannot improve any result and are also dropped.
    """
    frontier, seed = updates[-1], len(updates)
    settled = (
        _union_all(updates)
        .filter(col("hops") <= frontier.agg(F.min("hops")).first()[0])
        .select("node")
    )
    endpoints = paths.select("root", "node")
    neighbours = (
        endpoints.union(endpoints.select("node", "root"))
        .toDF("node", "neighbour")
        .distinct()
    )
    degrees = neighbours.groupBy("node").count()
    eligible = (
        degrees.filter(col("count") <= 3)
        .join(frontier, "node", "left_anti")
        .select("node")
    )
    eligible_edges = lookup_join(
        neighbours, eligible, ["node"], "left_semi", sample_from=paths
    )
    has_lower_hash = xxhash64(lit(seed), "node") <= xxhash64(lit(seed), "neighbour")
    contracted = materialise(
        eligible.join(
            eligible_edges.filter(has_lower_hash).select("neighbour").toDF("node"),
            "node",
            "left_anti",
        )
    )
    incoming_paths = lookup_join(paths, contracted, ["node"], "left_semi")
    remaining_paths = lookup_join(
        paths, contracted.union(settled), ["node"], "left_anti"
    )
    path_prefixes = incoming_paths.select(
        col("node").alias("root"), struct("root", "steps").alias("before")
    )
    joined = lookup_join(
        remaining_paths, path_prefixes, ["root"], "left", sample_from=paths
    ).select(
        coalesce("before.root", "root"),
        "node",
        col("steps") + null_to_zero("before.steps"),
    )
    return (
        materialise(_keep_shortest_paths(joined.toDF("root", "node", "steps"))),
        incoming_paths,
    )


def _search_junctions(paths: DataFrame, origins: DataFrame) -> DataFrame:
    """Propagate ``hops`` and ``origin`` along the paths until convergence, materialising only nodes that improve.

    Low-diameter graphs converge in a few iterations. In sparse, high-diameter graphs such as ladders, each further
    iteration contracts a fraction of the nodes. Their distances are computed afterwards, in reverse contraction order.
    """
    updates = [origins]
    contracted_paths = []
    frontier_size = True
    while frontier_size:
        if len(updates) > _PASSES_BEFORE_CONTRACTION:
            paths, incoming_paths = _contract_low_degree_nodes(paths, updates)
            contracted_paths.append(incoming_paths)
        candidates = _propagate_candidates(paths, updates[-1]).withColumn(
            "is_new", lit(True)
        )
        existing = likely_matches(_union_all(updates), candidates, ["node"]).withColumn(
            "is_new", lit(False)
        )
        frontier, frontier_size = materialise_and_count(
            _select_best_candidates([existing, candidates], "is_new")
            .filter("is_new")
            .drop("is_new")
        )
        updates.append(frontier)
    reached = [materialise(_select_best_candidates(updates))]
    for incoming_paths in reversed(contracted_paths):
        reached.append(
            materialise(
                _select_best_candidates(
                    [_propagate_candidates(incoming_paths, _union_all(reached))]
                )
            )
        )
    return _union_all(reached)


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each ``node`` reachable along directed edges.

    Ties go to the smallest origin. Pointer jumping collapses chains and trees, so only junctions need to be searched.
    """
    node = col("node")
    source = col("source")
    target = col("target")
    origins = materialise(
        origins.select(node, lit(0).alias("hops"), node.alias("origin")).distinct()
    )
    edges = materialise(
        edges.filter(source != target).select(source, target).distinct()
    )
    paths = _paths_from_junctions(
        lookup_join(
            edges, origins.select(node.alias("target")), ["target"], "left_anti"
        )
    )
    junctions = paths.select(col("root").alias("node")).distinct()
    reached = _search_junctions(
        materialise(lookup_join(paths, junctions, ["node"], "left_semi")), origins
    )
    return _select_best_candidates([reached, _propagate_candidates(paths, reached)])
