"""Point-in-time ledger snapshots and comparisons between them.

``changed_at`` is a change's event time and ``received_at`` is its arrival time, which may be months later. The
stored ledger is the state at the end of ``ledger_day``, and the change log is applied on top of it. Earlier
dates are rejected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.numbers import TOTAL_TYPE, sum_or_zero
from tenorbook.functions.terms import customer_or_unknown
from tenorbook.operators.cleaning import drop_time_of_day, normalise_case, parse_dates
from tenorbook.sources.book import AGREEMENT_COLUMNS


def _by_end_of(day: dt.date, timestamp_col: str) -> Column:
    return col(timestamp_col) < lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")


def _happened_by(day: dt.date, ledger_day: dt.date) -> Column:
    if day < ledger_day:
        raise ValueError(
            f"The ledger is that of {ledger_day}; the change log cannot take it back to {day}."
        )
    return _by_end_of(day, "changed_at")


def _reconstruct_states(
    agreements: DataFrame, changes: DataFrame, columns: Sequence[str], **filters: Column
) -> DataFrame:
    """Return one row per agreement, with a struct of ``columns`` for each named filter.

    Each struct holds the state after applying the matching changes, or null if the agreement does not exist in it.
    The change log is aggregated to one row per agreement and joined once, regardless of the number of filters.
    """
    row = struct(*columns)
    change = struct(
        "changed_at", "change_id", when(~col("is_deleted"), row).alias("row")
    )
    latest_changes = (
        drop_time_of_day(parse_dates(normalise_case(changes)))
        .groupBy("agreement_id")
        .agg(
            *[
                F.max(when(condition, change)).alias(name)
                for name, condition in filters.items()
            ]
        )
    )
    base_snapshot = normalise_case(agreements).select(
        "agreement_id", row.alias("booked")
    )
    states = [
        when(isnull(name), col("booked")).otherwise(col(name)["row"]).alias(name)
        for name in filters
    ]
    return base_snapshot.join(latest_changes, "agreement_id", "full").select(
        "agreement_id", *states
    )


def _exposure(state: Column) -> Column:
    return when(state["status"] == "active", state["monthly_payment"])


def ledger_as_of(
    agreements: DataFrame, changes: DataFrame, day: dt.date, *, ledger_day: dt.date
) -> DataFrame:
    """Return the ledger as of the end of ``day`` by event time, with currency and status normalised."""
    states = _reconstruct_states(
        agreements, changes, AGREEMENT_COLUMNS[1:], state=_happened_by(day, ledger_day)
    )
    return states.filter(isnotnull("state")).select("agreement_id", "state.*")


def restated_risk_scores(
    agreements: DataFrame, changes: DataFrame, day: dt.date, *, ledger_day: dt.date
) -> DataFrame:
    """Return customers whose reported exposure on ``day`` is restated by late-arriving changes."""
    is_effective = _happened_by(day, ledger_day)
    states = _reconstruct_states(
        agreements,
        changes,
        ["customer_id", "monthly_payment", "status"],
        reported=is_effective & _by_end_of(day, "received_at"),
        restated=is_effective,
    )
    reported = col("reported")
    restated = col("restated")
    null = lit(None)
    exposure_rows = explode_rows(
        {
            "customer_id": reported["customer_id"],
            "reported": _exposure(reported),
            "restated": null,
        },
        {
            "customer_id": restated["customer_id"],
            "reported": null,
            "restated": _exposure(restated),
        },
    )
    return (
        states.select(exposure_rows)
        .groupBy(customer_or_unknown())
        .agg(
            sum_or_zero(reported).alias("reported_exposure"),
            sum_or_zero(restated).alias("restated_exposure"),
        )
        .withColumn(
            "correction",
            (col("restated_exposure") - col("reported_exposure")).cast(TOTAL_TYPE),
        )
        .filter(col("correction") != 0)
    )


def exposure_bridge(
    agreements: DataFrame,
    changes: DataFrame,
    opening_day: dt.date,
    closing_day: dt.date,
    *,
    ledger_day: dt.date,
) -> DataFrame:
    """Reconcile opening to closing end-of-day active exposure by currency and movement type.

    ``movement`` is ``opening``, ``closing`` or a change reason: ``new``, ``deleted``, ``activated``, ``deactivated``,
    ``redenominated`` or ``repriced``. The opening figures plus the signed movements equal the closing figures.
    An agreement without a monthly payment is treated as inactive.
    """
    states = _reconstruct_states(
        agreements,
        changes,
        ["currency", "monthly_payment", "status"],
        before=_happened_by(opening_day, ledger_day),
        after=_happened_by(closing_day, ledger_day),
    )
    before, after = col("before"), col("after")
    change_reason = (
        when(before.isNull(), "new")
        .when(after.isNull(), "deleted")
        .when(_exposure(before).isNull(), "activated")
        .when(_exposure(after).isNull(), "deactivated")
        .when(~before["currency"].eqNullSafe(after["currency"]), "redenominated")
        .when(_exposure(before) != _exposure(after), "repriced")
    )

    def build_entry(state: Column, movement: Column, sign: int) -> dict[str, Column]:
        return {
            "currency": state["currency"],
            "movement": movement,
            "sign": lit(sign),
            "amount": _exposure(state),
        }

    entries = explode_rows(
        build_entry(before, lit("opening"), 1),
        build_entry(before, change_reason, -1),
        build_entry(after, change_reason, 1),
        build_entry(after, lit("closing"), 1),
    )
    return (
        states.select(entries)
        .dropna(subset=["movement", "amount"])
        .groupBy("currency", "movement")
        .agg(
            F.sum("sign").alias("agreement_count"),
            sum_or_zero(col("amount") * col("sign")).alias("total_exposure"),
        )
    )
