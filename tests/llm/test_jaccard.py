import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tenorbook.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import (
    CROSS_JOIN,
    assert_passed_through,
    assert_plan_matches_sql,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
    split_words,
)


def shingles(text, size=5):
    words = split_words(text and text.encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def brute_force_similar_pairs(records, config):
    shingle_sets = {
        doc_id: shingles(text, config.shingle_words) for doc_id, text in records
    }
    pairs = [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if shingle_sets[a] and shingle_sets[b]
    ]
    scored_pairs = [
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in pairs
    ]
    return [
        (a, b, float(jaccard))
        for a, b, jaccard in scored_pairs
        if jaccard >= config.ratio
    ]


def brute_force_clusters(records, config):
    component_ids = {doc_id: doc_id for doc_id, _ in records}
    for a, b, _ in brute_force_similar_pairs(records, config):
        min_label, max_label = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in component_ids.items()
        }
    return [
        (doc_id, len(shingles(text, config.shingle_words)), component_ids[doc_id])
        for doc_id, text in records
    ]


def near_duplicate_corpus():
    """Build near-duplicates around the threshold, a chain of successive edits, and texts sharing a long passage."""
    original = random_text(1, 90)
    passage = random_text(2, 60)
    chain = [random_text(3, 70)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = [
        replace_random_words(original, seed, 1 + seed % 3) for seed in range(50)
    ] + chain
    texts += [
        f"{passage} {random_text(seed, 1 + seed % 17)}" for seed in range(100, 140)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_clusters_and_chains_split_across_tiles_match_brute_force(spark, as_if_large):
    records = near_duplicate_corpus()
    config = SimilarityConfig(shard_bytes=5_000, block_shingles=5_000)
    result = group_near_duplicates(documents(spark, records), config)
    assert_same_rows(
        rows(result, "doc_id", "n_shingles", "component_id"),
        brute_force_clusters(records, config),
    )


@pytest.mark.parametrize("orders", [1, 5])
def test_small_vocabulary_clusters_match_brute_force(spark, orders):
    records = [
        (seed, random_text(seed, 1 + seed % 14, vocabulary=30)) for seed in range(150)
    ]
    config = SimilarityConfig(
        threshold=0.5,
        shingle_words=1,
        orders=orders,
        shard_bytes=900,
        block_shingles=4_000,
    )
    result = group_near_duplicates(documents(spark, records), config)
    assert_same_rows(
        rows(result, "doc_id", "n_shingles", "component_id"),
        brute_force_clusters(records, config),
    )


def test_finds_all_similar_pairs_and_links_exact_duplicates_only_to_their_representative(
    spark,
):
    records = near_duplicate_corpus()
    config = SimilarityConfig(block_shingles=8_000)
    duplicates = [(1000 + n, records[0][1]) for n in range(3)]
    expected = brute_force_similar_pairs(records, config) + [
        (0, doc_id, 1.0) for doc_id, _ in duplicates
    ]
    assert_same_rows(
        rows(find_similar_pairs(documents(spark, records + duplicates), config)),
        expected,
    )


def test_n_links_counts_each_pair_once_including_exact_duplicates(spark, as_if_large):
    records, config = near_duplicate_corpus(), SimilarityConfig(block_shingles=8_000)
    records += [(1000 + n, records[n % 20][1]) for n in range(30)]
    records += [
        (2000, None),
        (2001, ""),
        (2002, "only copies"),
        (2003, "only copies"),
        (2004, "alone"),
    ]
    n_links = Counter(
        doc_id
        for a, b, _ in brute_force_similar_pairs(records, config)
        for doc_id in (a, b)
    )
    result = group_near_duplicates(documents(spark, records), config)
    assert_same_rows(
        rows(result, "doc_id", "n_links"),
        [(doc_id, n_links[doc_id]) for doc_id, _ in records],
    )


EDGE_CASE_ROWS = [
    (1, "a b c d e f g h"),
    (2, "A b\tc d\ne f g  h i"),
    (3, "a b c d e f g"),
    (4, "Two Words"),
    (4, "Two Words"),
    (None, "two words"),
    (None, "without a name"),
    (5, "É"),
    (6, "é"),
    (7, None),
    (8, " \n"),
    (9, ""),
    (10, random_text(0, 100_000)),
    (11, replace_random_words(random_text(0, 100_000), 0, 100)),
]


def test_handles_edge_case_rows(spark):
    input_df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS), "size", "row_no", "component_id"
    )
    result = group_near_duplicates(input_df)
    expected = [
        (1, 4, 1, True),
        (2, 5, 1, False),
        (3, 3, 3, True),
        (4, 1, 4, True),
        (4, 1, 4, False),
        (None, 1, 4, False),
        (None, 1, None, True),
        (5, 1, 5, True),
        (6, 1, 6, True),
        (7, 0, 7, True),
        (8, 0, 8, True),
        (9, 0, 9, True),
        (10, 99_996, 10, True),
        (11, 99_996, 10, False),
    ]
    assert_same_rows(
        rows(result, "doc_id", "n_shingles", "component_id", "is_first"), expected
    )
    assert_passed_through(result, "size", "row_no")


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    input_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS), "is_first")
    result = drop_near_duplicates(input_df)
    assert result.columns == input_df.columns
    assert_same_rows(
        rows(result, "doc_id"),
        [(doc_id,) for doc_id in (1, 3, 4, None, 5, 6, 7, 8, 9, 10)],
    )
    assert_passed_through(result, "is_first")


def test_empty_input_returns_empty_result(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_plan_matches_reference_sql_without_cross_join(
    spark, sample_book, physical_plans
):
    result = assert_plan_matches_sql(spark, sample_book, "near_duplicate_groups")
    assert not CROSS_JOIN.search(physical_plans(result))
