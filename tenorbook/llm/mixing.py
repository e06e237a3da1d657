"""Upsample and downsample each source's documents so that sources reach target shares of the total word count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    isnan,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from tenorbook.functions.columns import column
from tenorbook.llm.corpus import (
    pack,
    store,
    store_and_aggregate,
    text_or_empty,
    unpack,
    word_count,
)
from tenorbook.operators.ordered import group_sum, running_sum, with_window_measures
from tenorbook.operators.skew import lookup_join

Weights = Mapping[str | None, float] | DataFrame

_RANDOM_BITS = 53


def _build_weight_table(sized_df: DataFrame, weights: Weights) -> DataFrame:
    """Return the total ``weight`` per ``source``, ignoring null, NaN and non-positive weights."""
    if not isinstance(weights, DataFrame):
        schema = (
            StructType()
            .add("name", sized_df.schema["source"].dataType["name"].dataType)
            .add("weight", DoubleType())
        )
        weights = sized_df.sparkSession.createDataFrame(
            [(name, float(w)) for name, w in weights.items()], schema
        )
    positive_df = weights.toDF("name", "weight").filter(
        (col("weight") > 0) & ~isnan("weight")
    )
    return positive_df.groupBy(struct("name").alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )


def _compute_source_targets(
    sized_df: DataFrame, weights_df: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` word counts.

    The budget is allocated by water-filling: all sources below their cap get the same number of words per unit of
    weight. With sources ordered by when they reach their cap, that level is the maximum ratio of remaining words to
    remaining weight after capping the preceding sources.
    """
    source_sizes_df = sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = col("weight")
    cap = col("source_size") * float(max_rate)
    sources_df, corpus_size = store_and_aggregate(
        source_sizes_df.join(weights_df, "source", "left").withColumn(
            "full_at", cap / weight
        ),
        F.sum("source_size"),
    )
    sums = {
        "filled": running_sum(cap),
        "served": running_sum(weight),
        "all_weight": group_sum(weight),
    }
    cumulative_df = with_window_measures(
        sources_df.filter(weight.isNotNull()), [], ["full_at", "source"], **sums
    )
    words_left = float(budget) * corpus_size - (col("filled") - cap)
    level = (
        cumulative_df.agg(
            F.max(words_left / (col("all_weight") - col("served") + weight))
        ).first()[0]
        or 0.0
    )
    target = least(cap, coalesce(weight * level, lit(0.0)))
    return store(sources_df.select("source", "source_size", target.alias("target")))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in a weighted mix of the sources.

    ``budget`` times the corpus word count is allocated to the sources in proportion to ``weights``, a mapping or a
    DataFrame of source and weight. Each target is capped at ``max_rate`` times its source's word count, and the
    excess is redistributed by weight. A source's sampling rate is its target divided by its size. A document gets
    floor(rate) copies, plus one if a normalised hash of the seed, its id and its text is below the rate's fractional
    part, so the result is deterministic regardless of partitioning.

    Every row is returned with ``size`` (its word count), ``source_size``, ``target`` and ``copies``. These overwrite
    columns of the same names; other columns pass through. Null and empty texts have size 0. Null is treated as a
    regular source, and ids may be null. Sources with no words or no positive weight get no copies. Duplicate rows
    are counted separately and get the same number of copies. Empty input produces an empty result.
    """
    if budget < 0 or max_rate <= 0:
        raise ValueError(
            "The budget cannot be negative, and the highest rate must be positive."
        )
    text = text_or_empty(text_column)
    sized_df = pack(
        documents,
        source=struct(column(source_column).alias("name")),
        size=word_count(text),
        draw=shiftrightunsigned(
            xxhash64(lit(seed), column(id_column), text), 64 - _RANDOM_BITS
        )
        / 2**_RANDOM_BITS,
    )
    targets_df = _compute_source_targets(
        sized_df, _build_weight_table(sized_df, weights), budget, max_rate
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("long")
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack(
        lookup_join(sized_df, targets_df, ["source"], spread_by=["draw"]),
        {**output_cols, "copies": copies},
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Resample the corpus, emitting each row as many times as ``plan_mix`` specifies, with only the input columns."""
    packed_df = pack(
        documents,
        doc_id=column(id_column),
        text=column(text_column),
        source=column(source_column),
    )
    plan_df = plan_mix(packed_df, weights, budget, max_rate, seed)
    return unpack(
        plan_df.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )
