import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tenorbook.llm import plans
from tenorbook.llm.corpus import read_table
from tenorbook.llm.mixing import mix_sources, plan_mix
from tests.helpers import assert_same_rows, rows, table
from tests.llm.corpora import (
    assert_passed_through,
    random_text,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def reference_mixing_targets(sizes, weights, max_rate=3):
    """Compute per-source targets by repeatedly capping sources at their limit and redistributing the excess."""
    targets, remaining, uncapped = {}, sum(sizes.values()), dict(weights)
    while uncapped:
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = [
            name for name, share in shares.items() if share > max_rate * sizes[name]
        ]
        if not over_cap:
            return {**targets, **shares}
        for name in over_cap:
            targets[name] = float(max_rate * sizes[name])
            remaining -= targets[name]
            del uncapped[name]
    return targets


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, as_if_large):
    counts = {"big": 900, "small": 10, None: 90, "unwanted": 200}
    sources = [name for name, count in counts.items() for _ in range(count)]
    input_df = table(
        spark, SCHEMA, [(n, random_text(n, 10), name) for n, name in enumerate(sources)]
    )
    plan_df = plan_mix(
        input_df, {"big": 1, "small": 8, None: 1, "absent": 5, "unwanted": 0}
    )
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.min("copies"), F.max("copies")
    )
    expected = [
        ("big", 9000, 9000.0, 1, 1),
        ("small", 100, 300.0, 3, 3),
        (None, 900, 2700.0, 3, 3),
    ]
    assert_same_rows(rows(totals_df), [*expected, ("unwanted", 2000, 0.0, 0, 0)])


def test_fractional_sampling_approximates_target_and_is_deterministic_per_seed(spark):
    input_df = table(
        spark, SCHEMA, [(n, "one two", "a" if n % 4 else "b") for n in range(8_000)]
    )

    def collect_sample(df, seed):
        return rows(mix_sources(df, {"a": 3, "b": 5}, seed=seed), "doc_id", "source")

    sample = collect_sample(input_df, seed=0)
    by_source = Counter(source for _, source in sample)
    assert by_source["a"] == pytest.approx(3_000, rel=0.05) and by_source[
        "b"
    ] == pytest.approx(5_000, rel=0.05)
    assert {(source, copies) for (_, source), copies in Counter(sample).items()} == {
        ("a", 1),
        ("b", 2),
        ("b", 3),
    }
    assert (
        sample
        == collect_sample(input_df.repartition(7), seed=0)
        != collect_sample(input_df, seed=1)
    )


def test_handles_edge_case_rows(spark):
    records = [
        (1, None, "a"),
        (None, random_text(0, 99_998), "a"),
        (2, "", "empty"),
        (3, "x", "b"),
        (3, "x", "b"),
    ]
    input_df = with_clashing_columns(
        table(spark, SCHEMA, records), "size", "copies", "draw"
    )
    weights = {"a": 1, "b": 1, "empty": 1}
    plan_df = plan_mix(input_df, weights, budget=5)
    expected = [
        (1, 0, 299_994.0, 3),
        (None, 99_998, 299_994.0, 3),
        (2, 0, 0.0, 0),
        (3, 1, 6.0, 3),
        (3, 1, 6.0, 3),
    ]
    assert_same_rows(rows(plan_df, "doc_id", "size", "target", "copies"), expected)
    mixed_df = mix_sources(input_df, weights, budget=5)
    assert mixed_df.columns == input_df.columns and mixed_df.count() == 12
    assert_passed_through(mixed_df, "size", "copies", "draw")


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, SCHEMA, [])
    assert mix_sources(empty_df, plans.rotating_weights(empty_df)).collect() == []


def test_weights_rotate_by_code_point_with_null_last(spark):
    names = ["B", "a", "～", "\U0001f600", None]
    input_df = table(spark, SCHEMA, [(1, "", name) for name in names * 2])
    assert_same_rows(
        rows(plans.rotating_weights(input_df)), zip(names, [1, 2, 3, 1, 2])
    )


def test_plan_meets_reference_targets(spark, sample_book):
    corpus = rows(
        read_table(spark, sample_book, "documents"), "doc_id", "text", "source"
    )
    doc_metadata = {
        doc_id: (len(split_words(text)), source) for doc_id, text, source in corpus
    }
    sizes = Counter()
    sum_squares = Counter()
    sampled = Counter()
    for size, source in doc_metadata.values():
        sizes[source] += size
        sum_squares[source] += size**2
    targets = reference_mixing_targets(
        sizes, {source: 1 + index % 3 for index, source in enumerate(sorted(sizes))}
    )
    result = plans.source_mix(spark, sample_book).collect()
    assert len(result) == len(doc_metadata)
    for row in result:
        size, source = doc_metadata[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.copies * size <= 3 * size
        sampled[source] += row.taken
    assert all(
        abs(sampled[source] - target) <= 2 * math.sqrt(sum_squares[source])
        for source, target in targets.items()
    )
