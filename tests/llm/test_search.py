import math
import random

import pytest
from pyspark.sql.functions import col

from tenorbook.llm.search import quantise, find_top_matches
from tests.helpers import assert_same_rows, rows, table
from tests.llm.corpora import assert_plan_matches_sql, with_clashing_columns

INTEGERS = "vec_id long, embedding array<long>"
DOUBLES = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, vectors, k):
    expected = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in vectors
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return expected


@pytest.mark.parametrize("largest", [1, 10**9])
def test_tiled_top_k_matches_brute_force_with_ties_or_large_scores(spark, largest):
    rng = random.Random(largest)
    vectors = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(3)])
        for vec_id in range(-50, 150)
    ]
    input_df = table(spark, INTEGERS, vectors)
    result = find_top_matches(
        input_df.filter("vec_id % 5 = 0"), input_df, k=7, tile_rows=16, fan_in=3
    )
    assert_same_rows(
        rows(result),
        brute_force_top_k([row for row in vectors if row[0] % 5 == 0], vectors, 7),
    )


def test_handles_edge_case_rows(spark):
    vectors = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [0.5]),
        (2, []),
        (3, [1.0, 1.0, 9.0]),
        (3, [1.0, 1.0, 9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    input_df = with_clashing_columns(
        table(spark, DOUBLES, vectors), "id", "shard", "score"
    )
    result = find_top_matches(
        input_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)"),
        input_df,
        tile_rows=2,
    )
    assert rows(result) == [
        (0, 1, 3, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, 0.5),
        (0, 4, 2, 0.0),
    ]


def test_overflowing_scores_are_clamped_to_long_range(spark):
    input_df = table(
        spark, INTEGERS, [(0, [2**62, 1]), (1, [4, 0]), (2, [-4, 0]), (3, [1, 1])]
    )
    result = find_top_matches(
        input_df.filter("vec_id = 0"), input_df, skip_own_id=False
    )
    assert rows(result) == [
        (0, 1, 0, 2**63 - 1),
        (0, 2, 1, 2**63 - 1),
        (0, 3, 3, 2**62 + 1),
        (0, 4, 2, -(2**63)),
    ]


def test_quantise_rounds_down(spark):
    input_df = table(
        spark, DOUBLES, [(1, [0.999, -0.001]), (2, [math.inf]), (3, [None])]
    )
    assert rows(input_df.select("vec_id", quantise(col("embedding"), 256))) == [
        (1, [255, -1]),
        (2, None),
        (3, None),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    df = table(spark, INTEGERS, [(1, [1])])
    empty_df = table(spark, INTEGERS, [])
    assert [
        find_top_matches(*inputs).count()
        for inputs in ((df, empty_df), (empty_df, df), (df, df))
    ] == [0, 0, 0]


def test_plan_matches_sql(spark, sample_book):
    assert_plan_matches_sql(spark, sample_book, "nearest_vectors", "embeddings")
