"""Distributed suffix array construction and repeat detection over many symbol sequences.

Every symbol has a position (``place``). Positions are consecutive within a ``sequence``, and lower means earlier.
A symbol that occurs only once cannot be part of a repeat, so it is dropped, and a suffix ends before the next such
symbol or at the end of its sequence. The array is ordered by ``symbol`` (the suffix's first symbol) and ``rank``
(the number of smaller suffixes with that first symbol). Equal suffixes share a rank.

Only DataFrame functions are used. Each window partition is limited to one sequence or one size-checked group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    posexplode,
    rank,
    row_number,
    sequence,
    struct,
    when,
)

from tenorbook.llm.corpus import store, store_and_aggregate
from tenorbook.operators.ordered import last_non_null, running_sum, with_window_measures
from tenorbook.operators.skew import lookup_join, get_min_bucket_rows

_GROUP_KEYS = ["symbol", "rank"]
_NEXT_RANK_KEYS = ["onward_symbol", "onward_rank"]


def _rank_by_first_symbol(symbols: DataFrame) -> DataFrame:
    """Rank suffixes by their first symbol. A symbol's id is the first position at which its ``value`` occurs."""
    value_counts = symbols.groupBy("value").agg(
        count("*").alias("copies"), F.min("place").alias("symbol")
    )
    repeated = lookup_join(symbols, value_counts.filter(col("copies") > 1), ["value"])
    segment_id = col("place") - row_number().over(
        Window.partitionBy("sequence").orderBy("place")
    )
    segment_end = F.max("place").over(Window.partitionBy("sequence", "stretch")) + 1
    return repeated.withColumn("stretch", segment_id).select(
        "sequence",
        "place",
        (segment_end - col("place")).alias("length"),
        "symbol",
        lit(0).cast("long").alias("rank"),
        "copies",
        col("symbol").alias("first"),
        lit(0).alias("lcp_floor"),
    )


def _refine_small_groups(suffixes: DataFrame) -> DataFrame:
    """Sort each group by the next-rank keys, adding each suffix's offset (``before``) and updating its tie stats."""
    group_window = Window.partitionBy(*_GROUP_KEYS).orderBy(*_NEXT_RANK_KEYS)
    tie_window = group_window.rangeBetween(Window.currentRow, Window.currentRow)
    return suffixes.withColumns(
        {
            "before": rank().over(group_window) - 1,
            "copies": count("*").over(tie_window),
            "first": F.min("place").over(tie_window),
        }
    )


def _refine_skewed_groups(suffixes: DataFrame) -> DataFrame:
    """Refine groups too large for one task, using tie counts, a bucketed running sum and a salted join."""
    tie_counts = suffixes.groupBy(*_GROUP_KEYS, *_NEXT_RANK_KEYS).agg(
        count("*").alias("copies"), F.min("place").alias("first")
    )
    running_totals = with_window_measures(
        store(tie_counts),
        _GROUP_KEYS,
        _NEXT_RANK_KEYS,
        before=running_sum(col("copies")),
    )
    rank_offsets = running_totals.withColumn("before", col("before") - col("copies"))
    return lookup_join(
        suffixes.drop("copies", "first"), rank_offsets, [*_GROUP_KEYS, *_NEXT_RANK_KEYS]
    )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Build a suffix array by prefix doubling from a materialised table of ``sequence``, ``place`` and ``value``.

    Each iteration extends a ranking by h symbols to 2h using the rank of the suffix h positions ahead (Manber and
    Myers, 1993). A suffix is resolved once it is unique or fully compared, and a sequence is excluded from further
    iterations once all its suffixes are resolved. Each row holds a suffix's ``length``, ``symbol``, ``rank``,
    occurrence count (``copies``) and earliest position (``first``). Its longest common prefix (LCP) with the next
    smaller suffix is at least ``lcp_floor`` and less than twice that.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("place")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    skew_threshold = get_min_bucket_rows(symbols.sparkSession)
    is_unresolved = col("is_open")
    is_skewed = col("copies") > skew_threshold
    suffixes, stride, finished = _rank_by_first_symbol(symbols), 1, []
    columns = suffixes.columns
    while True:
        next_rank_columns = {
            next_key: when(
                col("length") > stride, lead(group_key, stride).over(sequence_window)
            ).otherwise(-1)
            for next_key, group_key in zip(_NEXT_RANK_KEYS, _GROUP_KEYS)
        }
        rank_pairs = suffixes.withColumns(
            {
                **next_rank_columns,
                "is_open": (col("copies") > 1) & (col("length") >= stride),
            }
        )
        rank_pairs, max_group_size = store_and_aggregate(
            rank_pairs.withColumn(
                "is_needed", F.max(is_unresolved).over(unbounded_window)
            ),
            F.max(when(is_unresolved, col("copies"))),
        )
        finished.append(rank_pairs.filter(~col("is_needed")).select(*columns))
        if not max_group_size:
            return store(reduce(DataFrame.unionByName, finished).hint("rebalance"))
        refined = _refine_small_groups(rank_pairs.filter(is_unresolved & ~is_skewed))
        if max_group_size > skew_threshold:
            refined = refined.unionByName(
                _refine_skewed_groups(rank_pairs.filter(is_unresolved & is_skewed))
            )
        lcp_floor = when(col("before") > 0, stride).otherwise(col("lcp_floor"))
        ranked = refined.withColumns(
            {"rank": col("rank") + col("before"), "lcp_floor": lcp_floor}
        )
        suffixes = ranked.select(*columns).unionByName(
            rank_pairs.filter(col("is_needed") & ~is_unresolved).select(*columns)
        )
        stride *= 2


def compute_lcp(suffixes: DataFrame) -> DataFrame:
    """Return each suffix's first occurrence with ``lcp``, its common prefix length with the next smaller suffix.

    Adjacent suffix pairs at consecutive positions and the same distance apart form a chain that mismatches at the
    same symbol. Symbols are compared once per chain, and only within the LCP bounds established by sorting.
    """
    position = col("place")
    lcp_floor = col("lcp_floor")
    distinct = suffixes.filter(position == col("first"))
    predecessors = distinct.select(
        "symbol",
        (col("rank") + col("copies")).alias("rank"),
        struct("place", "length").alias("smaller"),
    )
    chain_keys = ["sequence", "distance", "chain"]
    adjacent_pairs = (
        distinct.filter(lcp_floor > 1)
        .join(predecessors, _GROUP_KEYS)
        .withColumn("distance", col("smaller.place") - position)
        .withColumn(
            "chain",
            position
            - row_number().over(
                Window.partitionBy("sequence", "distance").orderBy(position)
            ),
        )
    )
    search_ranges = adjacent_pairs.groupBy(*chain_keys).agg(
        F.max(position + lcp_floor).alias("low"),
        F.min(position + least(2 * lcp_floor - 1, "length", "smaller.length")).alias(
            "high"
        ),
    )
    symbols = suffixes.select(position, "symbol")
    first_mismatches = (
        search_ranges.withColumn("here", explode(sequence("low", "high")))
        .withColumn("there", col("here") + col("distance"))
        .join(symbols.toDF("here", "symbol_here"), "here", "left")
        .join(symbols.toDF("there", "symbol_there"), "there", "left")
        .filter(
            (col("here") == col("high")) | (col("symbol_here") != col("symbol_there"))
        )
        .groupBy(*chain_keys)
        .agg(F.min("here").alias("parting"))
    )
    exact_lcp = adjacent_pairs.join(first_mismatches, chain_keys).select(
        position, (col("parting") - position).alias("lcp")
    )
    return (
        distinct.join(exact_lcp, "place", "left")
        .withColumn("lcp", coalesce("lcp", lcp_floor))
        .drop("first", "lcp_floor")
    )


def find_repeated_runs(suffixes: DataFrame, max_depth: int) -> DataFrame:
    """Return the runs (``sequence``, ``place``, ``length``) that also occur at an earlier position.

    Adjacent suffixes that share at least d symbols form an LCP interval. Their common prefix is a repeat that
    cannot be extended in all its occurrences, and every occurrence but the earliest is a duplicate. Intervals are
    computed for each d up to ``max_depth``, so every duplicate of at most that length lies within a returned run,
    and longer ones are covered by returned runs of at least that length.

    ``copies`` is a lower bound on a run's occurrence count. A duplicate shorter than ``max_depth`` is a prefix of a
    returned run that either has the duplicate's exact count in ``copies`` or is at least ``max_depth`` symbols long.
    """
    depths = range(1, max_depth + 1)
    interval_starts = {
        f"opener_{depth}": last_non_null(when(col("lcp") < depth, col("rank")))
        for depth in depths
    }
    distinct = with_window_measures(
        store(compute_lcp(suffixes)), ["symbol"], ["rank"], **interval_starts
    )
    interval_keys = ["symbol", "level", "opener"]
    run_columns = ["sequence", "place", "length", "copies"]
    is_short_copy = (col("length") < max_depth) & (col("copies") > 1)
    members = store(
        distinct.select(
            "*", posexplode(array(*interval_starts)).alias("level", "opener")
        )
        .filter(col("length") > col("level"))
        .withColumn(
            "shared",
            when(col("rank") == col("opener"), col("length")).otherwise(col("lcp")),
        )
        .select(
            *interval_keys,
            "sequence",
            "place",
            "shared",
            "copies",
            is_short_copy.alias("is_short_copy"),
        )
    )
    repeats = (
        members.groupBy(*interval_keys)
        .agg(
            F.min("place").alias("earliest"),
            F.min("shared").alias("length"),
            F.sum("copies").alias("copies"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    prefixes = store(
        lookup_join(
            members.drop("shared", "copies"),
            repeats,
            interval_keys,
            sample_from=members,
        )
    )
    prefix_matches = prefixes.filter(col("place") > col("earliest"))
    full_matches = suffixes.filter(col("place") > col("first"))
    # A prefix may occur more often than its full suffix, but the intervals record this only for the first occurrence.
    propagated_matches = lookup_join(
        full_matches.filter(is_short_copy).select("sequence", "place", "first"),
        prefixes.filter("is_short_copy").select(
            col("place").alias("first"), "length", "copies"
        ),
        ["first"],
        sample_from=suffixes,
    )
    return reduce(
        DataFrame.unionByName,
        (
            runs.select(*run_columns)
            for runs in (prefix_matches, full_matches, propagated_matches)
        ),
    )
