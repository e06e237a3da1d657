"""Roll rates and forecasts for transitions between the on-time, late and unpaid payment states.

An agreement is observed from the month after it starts through the month it ends. Its monthly states are stored
in a few integer bitmasks, so its history fits in one small row and transitions are found with a shift and a mask.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    when,
)

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.dates import month_index, date_to_month_index
from tenorbook.functions.numbers import null_to_zero, ratio, bit_mask

STATES = ("on_time", "late", "unpaid")

_TRANSITIONS_PER_MASK = 61


def _count_state_transitions(
    agreements: DataFrame,
    payments: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
) -> DataFrame:
    """Per asset type, count transitions (``<from>_to_<to>``) and agreements by final-month state (``now_<state>``)."""
    first_index = date_to_month_index(first_month)
    last_index = date_to_month_index(last_month)
    if last_index < first_index:
        raise ValueError("last_month lies before first_month.")
    # Consecutive spans overlap by one month so that every transition falls within exactly one span.
    spans = [
        (start, min(start + _TRANSITIONS_PER_MASK, last_index))
        for start in range(
            first_index, max(last_index, first_index + 1), _TRANSITIONS_PER_MASK
        )
    ]

    month = col("month")
    masks = []
    for start, end in spans:
        month_bit = when(month.between(start, end), bit_mask(month - start))
        masks += [
            bit_or(month_bit).alias(f"paid_{start}"),
            bit_or(when(col("is_late"), month_bit)).alias(f"late_{start}"),
        ]
    payment_masks = (
        payments.withColumn("month", month_index("payment_date"))
        .groupBy("agreement_id")
        .agg(*masks)
    )

    histories = agreements.dropna(subset=["start_date", "end_date"]).join(
        payment_masks, "agreement_id", "left"
    )
    for start, end in spans:
        first_observed = greatest(month_index("start_date") + 1, lit(start))
        last_observed = least(month_index("end_date"), lit(end))
        observed_mask = bit_mask(last_observed - start + 1) - bit_mask(
            first_observed - start
        )
        histories = histories.withColumn(
            f"observed_{start}",
            when(first_observed <= last_observed, observed_mask).otherwise(0),
        )

    def get_state_mask(state: str, start: int) -> Column:
        paid = null_to_zero(f"paid_{start}")
        late = null_to_zero(f"late_{start}")
        mask = {
            "on_time": paid.bitwiseXOR(late),
            "late": late,
            "unpaid": bitwise_not(paid),
        }[state]
        return mask.bitwiseAND(col(f"observed_{start}"))

    def count_transitions(source: str, target: str) -> Column:
        transition_masks = [
            get_state_mask(source, start).bitwiseAND(
                shiftright(get_state_mask(target, start), 1)
            )
            for start, _ in spans
        ]
        return F.sum(sum(map(bit_count, transition_masks))).alias(
            f"{source}_to_{target}"
        )

    last_span_start = spans[-1][0]
    return histories.groupBy("asset_type").agg(
        *[
            count_transitions(source, target)
            for source, target in product(STATES, STATES)
        ],
        *[
            F.sum(
                bit_get(
                    get_state_mask(state, last_span_start),
                    lit(last_index - last_span_start),
                )
            ).alias(f"now_{state}")
            for state in STATES
        ],
    )


def roll_rates(
    agreements: DataFrame,
    payments: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
) -> DataFrame:
    """Return month-to-month transition counts and rates between payment states for each asset type."""
    transitions = [
        {
            "from_state": lit(source),
            "to_state": lit(target),
            "move_count": col(f"{source}_to_{target}"),
        }
        for source, target in product(STATES, STATES)
    ]
    from_state_total = F.sum("move_count").over(
        Window.partitionBy("asset_type", "from_state")
    )
    return (
        _count_state_transitions(agreements, payments, first_month, last_month)
        .select("asset_type", explode_rows(*transitions))
        .filter(col("move_count") > 0)
        .withColumn("share", ratio("move_count", from_state_total))
    )


def payment_state_forecast(
    agreements: DataFrame,
    payments: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
    months_ahead: int = 12,
) -> DataFrame:
    """Forecast agreement counts per state from ``last_month``, using each asset type's roll rates as a Markov chain.

    Assumes no agreement starts or ends. A state with no observed outgoing transitions is treated as absorbing.
    """

    def transition_probability(source: str, target: str) -> Column:
        from_state_total = sum(col(f"{source}_to_{state}") for state in STATES)
        return when(
            from_state_total > 0, col(f"{source}_to_{target}") / from_state_total
        ).otherwise(float(source == target))

    def append_next_month(acc: Column, _: Column) -> Column:
        current_counts = element_at(acc, -1)
        next_counts = [
            sum(
                current_counts[index] * transition_probability(source, target)
                for index, source in enumerate(STATES)
            )
            for target in STATES
        ]
        return array_append(acc, array(*next_counts))

    initial_counts = [col(f"now_{state}") for state in STATES]
    initial_forecast = array(array(*initial_counts)).cast("array<array<double>>")
    forecast = aggregate(
        array_repeat(lit(0), months_ahead), initial_forecast, append_next_month
    )
    state_rows = [
        {"state": lit(state), "expected_agreements": col("amounts")[index]}
        for index, state in enumerate(STATES)
    ]
    return (
        _count_state_transitions(agreements, payments, first_month, last_month)
        .filter(sum(initial_counts) > 0)
        .select("asset_type", posexplode(forecast).alias("months_ahead", "amounts"))
        .select("asset_type", "months_ahead", explode_rows(*state_rows))
    )
