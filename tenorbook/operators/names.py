"""Detect possible duplicate customers by fuzzy matching names within an edit distance of one.

Blocking replaces pairwise name comparison. Each customer is assigned to *blocks* (the ``circle`` column) whose
members all match each other: one per exact name, and one per wildcard pattern, such as ``sm?th``, that two names
match. The ``?`` matches zero or one character. Two customers are similar if and only if they share a block, so
even a name shared by a third of all customers needs only one large count and no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    getbit,
    inline,
    isnotnull,
    least,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    trim,
    when,
    xxhash64,
)

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.numbers import bit_mask
from tenorbook.operators.skew import (
    find_hot_keys,
    hash_is_in,
    key_hash,
    lookup_join,
    pair_join,
    estimate_task_count,
)
from tenorbook.sources.workspace import materialise, materialise_and_count

# Patterns are hashed in segments of this many characters to avoid copying a long name once per character.
_ID_BLOCK_SIZE = 64
_WHOLE_NAME = -1

# Sets of up to this many large blocks are matched by enumerating their non-empty subsets (at most 255).
_MAX_NARROW_SET_SIZE = 8


def normalised_name(name: Column | str) -> Column:
    """Lowercase and trim the name, collapsing runs of spaces, tabs and line breaks to a single space."""
    return trim(regexp_replace(lower(name), r"[ \t\r\n]+", " "))


def _fingerprint(*values: Column | str) -> Column:
    """Return a 128-bit hash of the values, wide enough to make collisions negligible among trillions of inputs."""
    return struct(
        xxhash64(lit(1), *values).alias("high"), xxhash64(lit(2), *values).alias("low")
    )


def _explode_pattern_halves(names: DataFrame) -> DataFrame:
    """Explode each name into four rows: one per half of a pattern of the same length or one character longer."""
    flags = (lit(False), lit(True))
    return names.select(
        "*",
        explode_rows(
            *[
                {"is_shorter": is_shorter, "is_first": is_first}
                for is_shorter in flags
                for is_first in flags
            ]
        ),
    )


def _half_bounds() -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) offsets of a pattern half."""
    pattern_length = length("name") + col("is_shorter").cast("int")
    midpoint = (pattern_length / 2).cast("int")
    is_first = col("is_first")
    return when(is_first, 0).otherwise(midpoint), when(is_first, midpoint).otherwise(
        pattern_length
    )


def _prefix_and_suffix(start: Column, end: Column) -> tuple[Column, Column]:
    """Return the parts of the name before and after the pattern range that contains the wildcard."""
    return left("name", start), substr("name", end + 1 - col("is_shorter").cast("int"))


def _explode_stems(halves: DataFrame) -> DataFrame:
    """Emit a stem fingerprint for each wildcard position (``gap``) in each half. A shorter name is its own stem."""
    start, end = _half_bounds()
    offset = col("offset")
    wildcard_pos = col("gap")
    segment = col("block")
    is_shorter = col("is_shorter")
    segment_end = least(offset + _ID_BLOCK_SIZE, end)
    offsets = when(start < end, sequence(start, end - 1, lit(_ID_BLOCK_SIZE)))
    segments = halves.withColumn("offset", explode(offsets)).select(
        "other_half",
        "is_common",
        _fingerprint("name").alias("name_key"),
        substr("name", offset + 1, segment_end - offset - is_shorter.cast("int")).alias(
            "block"
        ),
        _fingerprint(*_prefix_and_suffix(offset, segment_end)).alias("around_block"),
        is_shorter,
    )
    positions = when(is_shorter, array(lit(_WHOLE_NAME))).otherwise(
        sequence(lit(0), length(segment) - 1)
    )
    stem = _fingerprint(
        "around_block",
        concat(left(segment, wildcard_pos), substr(segment, wildcard_pos + 2)),
    )
    stems = segments.withColumn("gap", explode(positions)).withColumn("stem", stem)
    return stems.select("other_half", "name_key", "is_common", wildcard_pos, "stem.*")


def _shared_patterns(stems: DataFrame) -> DataFrame:
    """Return the names matching each pattern (``circle``) whose stem is shared by more than one name."""
    wildcard_pos = col("gap")
    name = struct("name_key", "is_common")
    # Names are distinct, so a stem has at most one row per segment position and character of the alphabet.
    stem_window = Window.partitionBy("high", "low", "other_half")
    shared_stems = (
        stems.withColumn(
            "is_shared",
            F.min("name_key.high").over(stem_window)
            != F.max("name_key.high").over(stem_window),
        )
        .withColumn(
            "shorter_name",
            first(when(wildcard_pos == _WHOLE_NAME, name), True).over(stem_window),
        )
        .filter(col("is_shared") & (wildcard_pos != _WHOLE_NAME))
    )
    return shared_stems.select(
        inline(array(name, "shorter_name")),
        _fingerprint("high", "low", wildcard_pos).alias("circle"),
    )


def _build_pattern_blocks(names: DataFrame) -> DataFrame:
    """Return ``name_key``, ``is_common`` and ``circle`` for each pattern a materialised name may share with another.

    A pattern is a *stem* (the name with one character deleted) plus the wildcard position. Names that share a
    pattern are identical in the half without the wildcard, so they are repartitioned by that half. Stems are many
    times larger than the names, so they are generated and matched within each task, and only for halves shared by
    multiple names. For hot keys, where a half has too many names for one task, the stems are shuffled instead.
    """
    halves, (start, end) = _explode_pattern_halves(names), _half_bounds()
    other_half_hash = xxhash64(end, *_prefix_and_suffix(start, end))
    keyed_halves = halves.withColumn("other_half", other_half_hash)
    all_stems = _explode_stems(keyed_halves)
    hot_keys = find_hot_keys(all_stems, ["other_half"])
    is_hot = hash_is_in(key_hash(["other_half"]), hot_keys.hashes)
    num_partitions = max(
        estimate_task_count(all_stems),
        int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Drop the hash before the shuffle and recompute it afterwards, because it does not compress.
    repartitioned = (
        keyed_halves.filter(~is_hot)
        .drop("other_half")
        .repartition(num_partitions, other_half_hash)
    )
    shared_halves = (
        repartitioned.withColumn("other_half", other_half_hash)
        .withColumn("names", count("*").over(Window.partitionBy("other_half")))
        .filter(col("names") > 1)
    )
    matches = _shared_patterns(_explode_stems(shared_halves)).union(
        _shared_patterns(_explode_stems(keyed_halves.filter(is_hot)))
    )
    return matches.dropna().distinct()


def _build_block_memberships(
    accounts: DataFrame, min_length: int, large_circle: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of blocks with two or more customers, and the ``common`` names matching each pattern.

    Each member row has ``customer_id``, ``circle``, the block's ``edits`` and ``smallest_id``, and an ``is_counted``
    flag. A name is common if at least ``large_circle`` customers share it. Those customers are counted only in its
    exact-name block, not in its pattern blocks.
    """
    name_key = _fingerprint("name").alias("name_key")
    is_common = col("is_common")
    customer_names = materialise(
        accounts.select("customer_id", normalised_name("customer_name").alias("name"))
        .filter(isnotnull("customer_id") & (length("name") >= min_length))
        .distinct()
    )
    name_counts = materialise(customer_names.groupBy("name").count())
    patterns = _build_pattern_blocks(
        name_counts.select("name", (col("count") >= large_circle).alias("is_common"))
    )
    pattern_blocks = patterns.select(
        "name_key", "circle", lit(1).alias("edits"), (~is_common).alias("is_counted")
    )
    exact_blocks = name_counts.filter(col("count") > 1).select(
        name_key, name_key.alias("circle"), lit(0), lit(True)
    )
    name_blocks = materialise(pattern_blocks.union(exact_blocks))
    members = materialise(
        lookup_join(
            customer_names.select("customer_id", name_key), name_blocks, ["name_key"]
        )
        .groupBy("customer_id", "circle", "edits")
        .agg(bool_or("is_counted").alias("is_counted"))
    )
    block_stats = members.groupBy("circle").agg(
        count("*").alias("size"), F.min("customer_id").alias("smallest_id")
    )
    common_names = name_blocks.filter(~col("is_counted")).select(
        "circle", col("name_key").alias("common")
    )
    return (
        materialise(
            lookup_join(members, block_stats.filter(col("size") > 1), ["circle"])
        ),
        common_names,
    )


def _find_nearest_matches(members: DataFrame) -> DataFrame:
    """Return each customer's nearest match by edit distance, breaking ties by smallest id.

    Within a block, it is enough to pair the smallest id with every other member, in both directions.
    """
    customer_id = col("customer_id")
    smallest_id = col("smallest_id")
    symmetric_pairs = explode_rows(
        {"customer_id": customer_id, "nearest_id": smallest_id},
        {"customer_id": smallest_id, "nearest_id": customer_id},
    )
    return (
        members.filter(customer_id != smallest_id)
        .select("edits", symmetric_pairs)
        .groupBy(customer_id)
        .agg(F.min(struct("edits", "nearest_id")).alias("best"))
        .select(customer_id, "best.*")
    )


def _block_set_fingerprint(block_key: Column) -> Column:
    """Aggregate a set of block keys into one fingerprint, since the set may be too large to collect into a row."""
    return struct(
        bit_xor(block_key["high"]).alias("high"), bit_xor(block_key["low"]).alias("low")
    )


def _explode_signed_subsets(block_sets: DataFrame, *keys: str) -> DataFrame:
    """Emit each non-empty ``subset`` of each narrow block set, with its inclusion-exclusion ``sign``."""
    block_keys, mask = col("circles"), col("mask")
    subset = F.filter(block_keys, lambda _, index: getbit(mask, index) == 1)
    return (
        block_sets.filter("is_narrow")
        .groupBy(*keys)
        .agg(sort_array(collect_list("circle")).alias("circles"))
        .withColumn("mask", explode(sequence(lit(1), bit_mask(size(block_keys)) - 1)))
        .select(
            *keys,
            _fingerprint(subset).alias("subset"),
            (bit_count(mask) % 2 * 2 - 1).alias("sign"),
        )
    )


def _count_large_block_members(
    query_sets: DataFrame, member_sets: DataFrame
) -> DataFrame:
    """For each query set (``view``), sum the customer counts (``heads``) of the member sets it shares a block with.

    Narrow sets are counted by inclusion-exclusion, so the row count is linear rather than quadratic in the number
    of sets. Only pairs involving one of the rare wide sets are enumerated.
    """
    customer_count = F.sum("heads").alias("heads")
    is_wide = ~col("is_narrow")
    subset_counts = (
        _explode_signed_subsets(member_sets, "party", "heads")
        .groupBy("subset")
        .agg(customer_count)
    )
    terms = lookup_join(
        materialise(_explode_signed_subsets(query_sets, "view")),
        subset_counts,
        ["subset"],
    )
    counts = terms.select("view", (col("sign") * col("heads")).alias("heads"))
    # A customer's member set is a subset of its query set, so a wide member set implies a wide query set.
    if not query_sets.filter(is_wide).isEmpty():
        for join_sides in (
            (query_sets.filter(is_wide), member_sets),
            (query_sets.filter(~is_wide), member_sets.filter(is_wide)),
        ):
            pairs = (
                pair_join(*join_sides, ["circle"])
                .select("view", "party", "heads")
                .distinct()
            )
            counts = counts.union(pairs.drop("party"))
    return counts.groupBy("view").agg(customer_count)


def _count_similar_customers(
    members: DataFrame, common_names: DataFrame, large_circle: int
) -> DataFrame:
    """Count the other customers in each customer's blocks, including the blocks of the common names that match them.

    Customers who match the same blocks share a ``profile`` and are processed together. The large blocks a customer
    matches are its *query set* (``view``), and those it is counted in are its *member set* (``party``). Members of
    small blocks are enumerated individually, and excluded if already counted through their member set.
    """
    block_key = col("circle")
    is_large = col("is_large")
    is_counted = col("is_counted")
    common_name_blocks = lookup_join(members, common_names, ["circle"]).select(
        "customer_id", "common", lit(False)
    )
    matched_blocks = members.select("customer_id", block_key, is_counted).union(
        common_name_blocks
    )
    matched_blocks = matched_blocks.groupBy("customer_id", block_key).agg(
        bool_or(is_counted).alias("is_counted")
    )
    size_flags = (
        members.filter(is_counted)
        .groupBy(block_key)
        .agg((count("*") >= large_circle).alias("is_large"))
    )
    assignments, large_assignment_count = materialise_and_count(
        lookup_join(matched_blocks, size_flags, ["circle"], sample_from=members),
        is_large,
    )
    set_filters = {
        "profile": lit(True),
        "view": is_large,
        "party": is_large & is_counted,
    }
    customers = materialise(
        assignments.groupBy("customer_id").agg(
            *[
                _block_set_fingerprint(when(condition, block_key)).alias(set_col)
                for set_col, condition in set_filters.items()
            ],
            *[
                count_if(condition).alias(f"{set_col}_size")
                for set_col, condition in set_filters.items()
            ],
        )
    )

    def build_block_sets(set_col: str, condition: Column) -> DataFrame:
        distinct_sets = customers.groupBy(
            set_col, (col(f"{set_col}_size") <= _MAX_NARROW_SET_SIZE).alias("is_narrow")
        ).agg(F.min("customer_id").alias("customer_id"), count("*").alias("heads"))
        return lookup_join(
            assignments.filter(condition), distinct_sets, ["customer_id"]
        ).select(set_col, "is_narrow", "heads", block_key)

    small_block_members = lookup_join(
        assignments.filter(is_counted & ~is_large), customers, ["customer_id"]
    )
    small_blocks = build_block_sets("profile", ~is_large).select("profile", block_key)
    matches = lookup_join(
        small_blocks,
        small_block_members.select(block_key, "customer_id", "party"),
        ["circle"],
        sample_from=assignments,
    )
    counts = matches.groupBy("profile", "party").agg(
        count_distinct("customer_id").alias("heads")
    )
    if large_assignment_count:
        query_sets, member_sets = (
            materialise(build_block_sets(set_col, set_filters[set_col]))
            for set_col in ("view", "party")
        )
        profiles = materialise(customers.select("profile", "view").distinct())
        counts = materialise(lookup_join(materialise(counts), profiles, ["profile"]))
        candidate_pairs = materialise(
            lookup_join(
                counts.select("view", "party").distinct(), member_sets, ["party"]
            )
        )
        overlapping = (
            lookup_join(candidate_pairs, query_sets, ["view", "circle"], "left_semi")
            .select("view", "party")
            .distinct()
        )
        small_only_counts = lookup_join(
            counts, overlapping, ["view", "party"], "left_anti"
        )
        large_block_counts = lookup_join(
            profiles,
            _count_large_block_members(query_sets.drop("heads"), member_sets),
            ["view"],
        )
        counts = small_only_counts.select("profile", "heads").union(
            large_block_counts.select("profile", "heads")
        )
    totals = counts.groupBy("profile").agg((F.sum("heads") - 1).alias("similar_count"))
    return lookup_join(
        customers.select("customer_id", "profile"), totals, ["profile"]
    ).drop("profile")


def similar_customer_names(
    accounts: DataFrame, min_length: int = 8, large_circle: int = 100
) -> DataFrame:
    """Return the match count and nearest match for each customer whose name is within one edit of another customer's.

    An edit inserts, deletes or replaces one code point. Names are compared in full, regardless of length; those
    shorter than ``min_length`` are too ambiguous and are ignored. ``large_circle`` affects only performance.
    """
    members, common_names = _build_block_memberships(
        accounts, min_length, max(large_circle, 2)
    )
    counts = _count_similar_customers(members, common_names, large_circle)
    return counts.join(_find_nearest_matches(members), "customer_id").select(
        "customer_id", "similar_count", "nearest_id", "edits"
    )
