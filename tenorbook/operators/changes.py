"""History and as-of joins over the agreement change log. Changes are ordered by ``changed_at``, then ``change_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from tenorbook.operators.ordered import (
    lead_value,
    last_non_null,
    lag_value,
    running_sum,
    with_window_measures,
)
from tenorbook.sources.workspace import materialise


def build_agreement_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each agreement's customer, monthly payment and status.

    Changes that alter none of these fields are ignored. A deletion closes the current version without opening one.
    """
    terms = struct("customer_id", "monthly_payment", lower("status").alias("status"))
    state = struct(when(~col("is_deleted"), terms).alias("terms"))
    states = changes.groupBy("agreement_id", col("changed_at").alias("valid_from")).agg(
        max_by(state, "change_id").alias("state")
    )
    with_previous = with_window_measures(
        materialise(states),
        ["agreement_id"],
        ["valid_from"],
        state_before=lag_value(col("state")),
    )
    transitions = with_previous.filter(
        ~col("state").eqNullSafe(col("state_before"))
    ).drop("state_before")
    has_terms = isnotnull("state.terms")
    versions = with_window_measures(
        materialise(transitions),
        ["agreement_id"],
        ["valid_from"],
        version_no=running_sum(has_terms.cast("int")),
        valid_to=lead_value(col("valid_from")),
    )
    return versions.filter(has_terms).select(
        "agreement_id",
        col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        "state.terms.*",
    )


def join_payment_terms_as_of(
    payment_feed: DataFrame, changes: DataFrame, agreements: DataFrame
) -> DataFrame:
    """Join each payment to the agreement terms as of its payment time and compute the shortfall.

    ``terms_source`` is ``change`` or ``deleted`` if a change applies, otherwise ``ledger`` or ``unknown``.
    The ledger row, changes and payments are unioned into one timeline per agreement and the terms are
    forward-filled, which avoids a range join between payments and changes.
    """

    def build_terms(source: Column, change_id: Column, in_force: Column) -> Column:
        return struct(
            source.alias("source"),
            change_id.alias("change_id"),
            when(in_force, col("monthly_payment")).alias("monthly_payment"),
            when(in_force, lower("status")).alias("status"),
        ).alias("terms")

    is_deleted = col("is_deleted")
    ledger_terms = agreements.select(
        "agreement_id", build_terms(lit("ledger"), lit(None).cast("bigint"), lit(True))
    )
    change_events = changes.select(
        "agreement_id",
        col("changed_at").alias("moment"),
        "change_id",
        build_terms(
            when(is_deleted, "deleted").otherwise("change"),
            col("change_id"),
            ~is_deleted,
        ),
    )
    payment_events = payment_feed.dropna(subset=["agreement_id", "paid_at"]).select(
        "agreement_id", col("paid_at").alias("moment"), "payment_id", "amount_paid"
    )
    events = materialise(
        payment_events.unionByName(change_events, allowMissingColumns=True).distinct()
    )
    # Nulls sort first, so the ledger row precedes all events and a change precedes a payment with the same timestamp.
    timeline = with_window_measures(
        events.unionByName(ledger_terms, allowMissingColumns=True),
        ["agreement_id"],
        ["moment", "payment_id", "change_id"],
        held=last_non_null(col("terms")),
    )
    return timeline.filter(isnotnull("payment_id")).select(
        "payment_id",
        "agreement_id",
        coalesce("held.source", lit("unknown")).alias("terms_source"),
        "held.change_id",
        "held.monthly_payment",
        "held.status",
        (col("held.monthly_payment") - col("amount_paid")).alias("shortfall"),
    )
