"""Streaming jobs on the payment feed.

Agreements are joined per micro-batch rather than in the streaming plan, so only the agreements referenced by
the batch are read and shuffled, and its hot keys can be detected and salted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    unix_date,
    weekday,
    when,
)

from tenorbook.functions.numbers import percentage, sum_or_zero
from tenorbook.functions.terms import (
    DORMANCY_DAYS,
    currency_code,
    has_status,
    is_dormant,
)
from tenorbook.operators.dormancy import get_last_payment_dates
from tenorbook.operators.skew import lookup_join
from tenorbook.sources.batch_tables import (
    AppendTable,
    PeriodTable,
    StaticLookup,
    UpsertTable,
)
from tenorbook.sources.outputs import OutputFolder
from tenorbook.sources.pruning import likely_matches
from tenorbook.sources.workspace import materialise
from tenorbook.streaming.feeds import CHANGES, PAYMENT_FEED
from tenorbook.streaming.job import StreamJob, deduplicate_by_id


def _deduplicate_payments(feed: DataFrame, *columns: Column | str) -> DataFrame:
    return deduplicate_by_id(
        feed.select("payment_id", "agreement_id", *columns), "payment_id"
    )


def _build_agreement_lookup(
    agreements: DataFrame, *columns: Column | str
) -> StaticLookup:
    return StaticLookup(agreements.select("agreement_id", *columns), ["agreement_id"])


def _with_agreement(
    batch_df: DataFrame, agreements: StaticLookup, how: str
) -> DataFrame:
    return lookup_join(
        batch_df, agreements.likely_matches(batch_df), ["agreement_id"], how
    )


def _add_batch_idempotently(
    totals: UpsertTable, batch_id: str, increments: DataFrame
) -> None:
    """Skip replayed batches: their messages are identical, even if a newer ledger would give different totals."""
    if batch_id not in totals.applied_batches:
        totals.add(batch_id, materialise(increments))


class PaymentIngest(StreamJob):
    """Deduplicates payments, enriches them with customer and currency, and quarantines invalid records."""

    streams = (PAYMENT_FEED,)
    static_tables = ("agreements",)
    _SCHEMA = (
        "payment_id bigint, agreement_id string, customer_id string, currency string, paid_at timestamp_ntz, "
        "amount_paid decimal(12,2), is_late boolean, outcome string"
    )

    def __init__(self, outputs: OutputFolder, agreements: DataFrame) -> None:
        super().__init__(outputs)
        self._payers = _build_agreement_lookup(
            agreements, "customer_id", currency_code(), lit(True).alias("is_known")
        )
        self.accepted = AppendTable(outputs, "accepted_payments", self._SCHEMA)
        self.quarantine = AppendTable(outputs, "quarantined_payments", self._SCHEMA)

    def transform(self, feed: DataFrame) -> DataFrame:
        return _deduplicate_payments(feed, "paid_at", "amount_paid", "is_late")

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        outcome = (
            when(isnull("is_known"), "unknown_agreement")
            .when(isnull("paid_at"), "no_time")
            .when(isnull("amount_paid"), "no_amount")
            .otherwise("accepted")
        )
        classified_df = (
            _with_agreement(batch_df, self._payers, "left")
            .withColumn("outcome", outcome)
            .persist()
        )
        try:
            self.accepted.append(
                batch_id, classified_df.filter(col("outcome") == "accepted")
            )
            self.quarantine.append(
                batch_id, classified_df.filter(col("outcome") != "accepted")
            )
        finally:
            classified_df.unpersist()

    def result(self) -> DataFrame:
        """Return the accepted and quarantined payments, each with its ``outcome``."""
        return self.accepted.read().union(self.quarantine.read()).drop("batch")


class DailyCollections(StreamJob):
    """Aggregates payments by day and currency, with separate totals for late-arriving messages."""

    streams = (PAYMENT_FEED,)
    static_tables = ("agreements",)
    _SCHEMA = (
        "paid_day date, currency string, timely_count bigint, timely_amount decimal(22,2), "
        "delayed_count bigint, delayed_amount decimal(22,2)"
    )

    def __init__(
        self, outputs: OutputFolder, agreements: DataFrame, max_delay_hours: int = 72
    ) -> None:
        super().__init__(outputs)
        self._currencies = _build_agreement_lookup(agreements, currency_code())
        self._daily = UpsertTable(
            outputs, "daily_collections", self._SCHEMA, ["paid_day", "currency"]
        )
        self._max_delay = dt.timedelta(hours=max_delay_hours)

    def transform(self, feed: DataFrame) -> DataFrame:
        paid_at = col("paid_at")
        is_delayed = (col("received_at") > paid_at + self._max_delay).alias(
            "is_delayed"
        )
        paid_day = paid_at.cast("date").alias("paid_day")
        return _deduplicate_payments(
            feed.filter(paid_at.isNotNull()), paid_day, is_delayed, "amount_paid"
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        is_delayed = col("is_delayed")
        amount = col("amount_paid")
        increments = (
            _with_agreement(batch_df, self._currencies, "left")
            .groupBy("paid_day", "currency")
            .agg(
                count_if(~is_delayed).alias("timely_count"),
                sum_or_zero(when(~is_delayed, amount)).alias("timely_amount"),
                count_if(is_delayed).alias("delayed_count"),
                sum_or_zero(when(is_delayed, amount)).alias("delayed_amount"),
            )
        )
        _add_batch_idempotently(self._daily, batch_id, increments)

    def result(self) -> DataFrame:
        """Return the daily totals, including the most recent days."""
        return self._daily.read()


class RollingLateRate(StreamJob):
    """Computes the late-payment rate per asset type over multi-week sliding windows that start every Monday.

    Counts are stored per week, so a payment is added once rather than to every overlapping window.
    """

    streams = (PAYMENT_FEED,)
    static_tables = ("agreements",)
    _SCHEMA = "week date, asset_type string, payment_count bigint, late_count bigint"

    def __init__(
        self,
        outputs: OutputFolder,
        agreements: DataFrame,
        weeks: int = 12,
        count_threshold: int = 100,
    ) -> None:
        super().__init__(outputs)
        self._asset_types = _build_agreement_lookup(agreements, "asset_type")
        self._weekly = UpsertTable(
            outputs, "weekly_lateness", self._SCHEMA, ["week", "asset_type"]
        )
        self._weeks = weeks
        self._more_than = count_threshold

    def transform(self, feed: DataFrame) -> DataFrame:
        day = col("paid_at").cast("date")
        return _deduplicate_payments(
            feed.filter(day.isNotNull()),
            date_sub(day, weekday(day)).alias("week"),
            "is_late",
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        increments = (
            _with_agreement(batch_df, self._asset_types, "inner")
            .groupBy("week", "asset_type")
            .agg(
                count("*").alias("payment_count"),
                count_if("is_late").alias("late_count"),
            )
        )
        _add_batch_idempotently(self._weekly, batch_id, increments)

    def result(self) -> DataFrame:
        """Return the ``late_payment_rate`` for each window and asset type above the payment count threshold."""
        window_starts = array(
            *[date_sub("week", 7 * week_offset) for week_offset in range(self._weeks)]
        )
        return (
            self._weekly.read()
            .withColumn("window_start", explode(window_starts))
            .groupBy("window_start", "asset_type")
            .agg(
                F.sum("payment_count").alias("payment_count"),
                F.sum("late_count").alias("late_count"),
            )
            .filter(col("payment_count") > self._more_than)
            .withColumn(
                "late_payment_rate", percentage(col("late_count"), col("payment_count"))
            )
        )


class DormancyWatch(StreamJob):
    """Tracks dormant customers, flagging them as the as-of date advances and clearing the flag when they pay.

    The as-of date is the feed's latest arrival date. It and the last payment dates never decrease, so duplicate
    and late messages are harmless and no deduplication state is needed. A batch looks up only its own customers. When
    the as-of date advances, it also reads those who just became dormant, whom the table's sort order clusters together.
    """

    streams = (PAYMENT_FEED,)
    static_tables = ("customers", "agreements", "payments")
    has_state = False
    _SCHEMA = (
        "customer_id string, segment string, last_payment_date date, is_dormant boolean"
    )
    _STATE = ("segment", "last_payment_date", "is_dormant")

    def __init__(
        self,
        outputs: OutputFolder,
        customers: DataFrame,
        agreements: DataFrame,
        historical_payments: DataFrame,
        days: int = DORMANCY_DAYS,
    ) -> None:
        super().__init__(outputs)
        self._payers = _build_agreement_lookup(agreements, "customer_id")
        self._days = days
        self._clock = UpsertTable(
            outputs, "feed_clock", "feed string, as_of date", ["feed"]
        )
        self._watched = UpsertTable(
            outputs,
            "watched_customers",
            self._SCHEMA,
            ["customer_id"],
            sort_by=["last_payment_date"],
        )
        last_payments = get_last_payment_dates(
            customers, agreements, historical_payments, has_status("active")
        )
        self._watched.create(
            last_payments.withColumn("is_dormant", isnull("last_payment_date"))
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed.select(
            "agreement_id", col("paid_at").cast("date"), col("received_at").cast("date")
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        prev_as_of = self._as_of()
        latest_arrival = batch_df.agg(F.max("received_at")).first()[0]
        as_of = max(filter(None, (prev_as_of, latest_arrival)), default=None)
        last_paid = F.max("paid_at").alias("paid_at")
        updates = (
            batch_df.groupBy("agreement_id")
            .agg(last_paid)
            .join(self._payers.likely_matches(batch_df), "agreement_id")
            .select("customer_id", "paid_at")
        )
        if as_of != prev_as_of:
            updates = updates.unionByName(
                self._expired_between(prev_as_of, as_of), allowMissingColumns=True
            )

        def get_changed_rows(joined_df: DataFrame) -> DataFrame:
            return (
                joined_df.filter(isnotnull("stored"))
                .withColumn(
                    "last_payment_date", greatest("stored.last_payment_date", "paid_at")
                )
                .withColumn(
                    "is_dormant", is_dormant(lit(as_of).cast("date"), self._days)
                )
                .withColumn("segment", col("stored.segment"))
                .filter(struct(*self._STATE) != col("stored"))
            )

        self._watched.merge(
            batch_id, materialise(updates), [last_paid], self._STATE, get_changed_rows
        )
        if as_of != prev_as_of:
            self._clock.upsert(
                batch_id,
                batch_df.sparkSession.sql(
                    "SELECT 'payments' AS feed, ? AS as_of", [as_of]
                ),
            )

    def result(self) -> DataFrame:
        """Return the currently dormant customers with ``days_silent``, which is null if they never paid."""
        dormant = self._watched.read().filter("is_dormant").drop("is_dormant")
        return dormant.withColumn(
            "days_silent",
            datediff(lit(self._as_of()).cast("date"), "last_payment_date"),
        )

    def _as_of(self) -> dt.date | None:
        return self._clock.read().first().as_of if self._clock.is_created else None

    def _expired_between(self, prev_as_of: dt.date | None, as_of: dt.date) -> DataFrame:
        last_paid = col("last_payment_date")
        dormancy_period = dt.timedelta(self._days)
        expired = self._watched.read().filter(last_paid < as_of - dormancy_period)
        return (
            expired.filter(last_paid >= prev_as_of - dormancy_period)
            if prev_as_of
            else expired
        ).select("customer_id")


class ClosureAlerts(StreamJob):
    """Joins the payment and change streams to flag payments collected soon after an agreement is closed or deleted.

    Both sides are stored by periods one day longer than the alert window, so events can arrive in any order and
    with any delay. A batch reads only the periods it affects. Hot keys are detected for every join,
    so an agreement that becomes skewed at any time is spread across tasks.
    """

    streams = (PAYMENT_FEED, CHANGES)
    has_state = False
    _PAYMENT = "payment_id bigint, agreement_id string, paid_at timestamp_ntz, amount_paid decimal(12,2)"
    _CLOSURE = "change_id bigint, agreement_id string, closed_at timestamp_ntz"
    _ALERT = (
        "payment_id bigint, change_id bigint, agreement_id string, closed_at timestamp_ntz, "
        "paid_at timestamp_ntz, amount_paid decimal(12,2)"
    )

    def __init__(self, outputs: OutputFolder, days: int = 30) -> None:
        super().__init__(outputs)
        self._payments = PeriodTable(outputs, f"payments_by_{days}_days", self._PAYMENT)
        self._closures = PeriodTable(outputs, f"closures_by_{days}_days", self._CLOSURE)
        self._alerts = PeriodTable(outputs, "payments_after_closure", self._ALERT)
        self._watch = dt.timedelta(days)

    def transform(self, feed: DataFrame, changes: DataFrame) -> DataFrame:
        def to_period(timestamp: Column) -> Column:
            return floor(unix_date(timestamp.cast("date")) / (self._watch.days + 1))

        paid_at = col("paid_at")
        closed_at = col("changed_at")
        positive_payments = feed.filter(col("amount_paid") > 0).withColumn(
            "period", to_period(paid_at)
        )
        payments = positive_payments.select(
            "payment_id", "agreement_id", paid_at, "amount_paid", "period"
        )
        alert_period = explode(
            sequence(to_period(closed_at), to_period(closed_at + self._watch))
        ).alias("period")
        closure_events = changes.filter(col("is_deleted") | has_status("closed"))
        closures = closure_events.select(
            "change_id", "agreement_id", closed_at.alias("closed_at"), alert_period
        )
        return payments.unionByName(closures, allowMissingColumns=True).dropna(
            subset=["agreement_id", "period"]
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        is_payment = isnotnull("paid_at")
        is_new = col("batch") == batch_id
        period_aggs = [
            collect_set(when(condition, col("period")))
            for condition in (is_payment, ~is_payment)
        ]
        payment_periods, closure_periods = batch_df.agg(*period_aggs).first()
        self._payments.append(batch_id, batch_df.filter(is_payment))
        self._closures.append(batch_id, batch_df.filter(~is_payment))
        matches = self._matches(
            self._payments.read(payment_periods).filter(is_new),
            self._closures.read(payment_periods),
        ).union(
            self._matches(
                self._payments.read(closure_periods).filter(~is_new),
                self._closures.read(closure_periods).filter(is_new),
            )
        )
        existing_alerts = self._alerts.read(payment_periods + closure_periods).filter(
            ~is_new
        )
        self._alerts.append(
            batch_id,
            matches.distinct().join(
                existing_alerts, ["payment_id", "change_id"], "left_anti"
            ),
        )

    def result(self) -> DataFrame:
        """Return one alert per matching payment and closure."""
        return self._alerts.read().drop("period", "batch")

    def _matches(self, payments: DataFrame, closures: DataFrame) -> DataFrame:
        join_keys = ["agreement_id", "period"]
        paid_at = col("paid_at")
        closed_at = col("closed_at")
        candidates = likely_matches(payments.drop("batch"), closures, join_keys)
        joined_df = lookup_join(
            candidates,
            closures.drop("batch").distinct(),
            join_keys,
            sample_from=payments,
        )
        return joined_df.filter(
            (paid_at > closed_at) & (paid_at <= closed_at + self._watch)
        )
