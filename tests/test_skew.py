"""Tests that skew-aware joins and windows match the standard operations while splitting hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lead,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tenorbook.operators import ordered
from tenorbook.operators.skew import repartition_for_grouping, lookup_join
from tenorbook.sources.pruning import likely_matches
from tenorbook.sources.workspace import materialise
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    rows,
    new_session_with_settings,
    table,
    values,
)

ROW_COUNT = 6_000


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with 16 shuffle partitions and AQE coalescing disabled, so partition sizes can be measured."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return new_session_with_settings(spark, LARGE_DATA_SETTINGS | settings)


@pytest.fixture(scope="module")
def skewed(large):
    """Return a multi-file table where about a third of the rows share a hot key and another third have a null key."""
    rng = random.Random(2)
    keys = [
        rng.choice(["hot", None, f"k{rng.randrange(400)}"]) for _ in range(ROW_COUNT)
    ]
    amounts = [
        rng.choice([None, None, rng.randrange(-9, 99)]) for _ in range(ROW_COUNT)
    ]
    positions = rng.sample([None, *range(1, ROW_COUNT)], ROW_COUNT)
    return materialise(
        table(
            large, "key string, place int, amount int", zip(keys, positions, amounts)
        ).repartition(8)
    )


def largest_partition_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow().column("task").to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(large, skewed, how):
    lookup = table(
        large,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("k7", 3), (None, 4), ("unused", 5)],
    )
    assert rows(lookup_join(skewed, lookup, ["key"], how)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_keys_across_partitions(skewed):
    counts = skewed.groupBy("key").count()
    assert largest_partition_share(skewed.join(counts, "key", "left")) > 0.3
    assert largest_partition_share(lookup_join(skewed, counts, ["key"], "left")) < 0.15


def test_salted_join_rejects_full_join_and_mismatched_key_types(large, skewed):
    with pytest.raises(ValueError, match="repeated lookup rows"):
        lookup_join(skewed, skewed, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed, large.range(1).toDF("place"), ["place"])


def test_repartition_for_grouping_preserves_totals_and_preaggregates_hot_keys(skewed):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    repartitioned_df = repartition_for_grouping(
        skewed.select("key", "amount"), ["key"], 16, sum_by_key
    )
    assert rows(sum_by_key(repartitioned_df)) == rows(sum_by_key(skewed))
    assert repartitioned_df.where("key = 'hot' OR key IS NULL").count() == 2
    assert largest_partition_share(repartitioned_df) < 0.15


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_standard_window_functions(skewed, keys):
    amount = col("amount")
    position = struct("place")
    sparse_value = when(col("place") % 997 == 0, col("place"))
    window = Window.partitionBy(*keys).orderBy("place")
    expected_df = skewed.withColumns(
        {
            "so_far": zeroifnull(F.sum(amount).over(window)),
            "in_all": zeroifnull(F.sum(amount).over(Window.partitionBy(*keys))),
            "before": lag(position).over(window),
            "after": lead(position).over(window),
            "last_seen": last(sparse_value, ignorenulls=True).over(window),
        }
    )
    actual_df = ordered.with_window_measures(
        skewed,
        keys,
        ["place"],
        so_far=ordered.running_sum(amount),
        in_all=ordered.group_sum(amount),
        before=ordered.lag_value(position),
        after=ordered.lead_value(position),
        last_seen=ordered.last_non_null(sparse_value),
    )
    assert rows(actual_df) == rows(expected_df)
    assert largest_partition_share(expected_df) > 0.3
    assert largest_partition_share(actual_df) < 0.2


def test_skewed_sort_has_consecutive_row_numbers_and_distributes_duplicate_keys(skewed):
    numbered_df = ordered.with_row_number(
        ordered.sort_skewed(skewed.select("key"), ["key"]), "number"
    )
    assert values(numbered_df, "number") == list(range(1, ROW_COUNT + 1))
    assert values(numbered_df, "key") == sorted(
        values(skewed, "key"), key=lambda key: key or ""
    )
    assert largest_partition_share(numbered_df) < 0.2


def test_pruning_keeps_all_matches_with_few_false_positives(large):
    source_df = large.range(50_000).union(table(large, "id bigint", [[None]]))
    lookup_keys = [None, *range(0, 50_000, 500)]
    candidate_keys = values(
        likely_matches(
            source_df, table(large, "id bigint", [[key] for key in lookup_keys]), ["id"]
        ),
        "id",
    )
    assert set(lookup_keys) <= set(candidate_keys) and len(candidate_keys) < 2 * len(
        lookup_keys
    )
