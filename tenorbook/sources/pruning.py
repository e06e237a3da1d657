"""Pre-filter a large table by a batch's join keys to reduce shuffle volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tenorbook.functions.numbers import bit_mask

# Maximum rows in the broadcast bitmap, one 64-bit word each. Stays selective for tens of millions of keys.
MAX_WORDS = 2**21


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def likely_matches(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all table rows whose key occurs in the batch (null-safe), possibly with false positives.

    The batch's keys are hashed into a fixed-size bitmap (a single-hash Bloom filter) applied during the table
    scan. A larger batch only raises the false positive rate. Tables small enough to broadcast are not worth
    filtering and are returned as is. The key columns must have the same types on both sides.
    """
    if fits_broadcast(table):
        return table
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(MAX_WORDS))
    mask = bit_mask(key_hash.bitwiseAND(63))
    bitmap_df = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return table.join(broadcast(bitmap_df), is_bit_set, "left_semi")
