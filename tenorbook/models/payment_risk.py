"""Late payment and customer dormancy prediction.

Both models train on point-in-time snapshots: features are computed as of earlier cutoff dates, and each
snapshot is labelled with the outcome in the following period. ``history`` is the number of historical
cutoffs. With ``retrain=False``, the saved model is used for scoring.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    datediff,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    when,
)

from tenorbook.functions.numbers import null_to_zero
from tenorbook.functions.terms import due_date, instalments_due_by
from tenorbook.models.training import (
    build_feature_columns,
    fit_and_save_classifier,
    with_probability,
)
from tenorbook.operators.skew import (
    repartition_for_grouping,
    lookup_join,
    estimate_task_count,
)
from tenorbook.sources.outputs import OutputFolder
from tenorbook.sources.workspace import materialise

LATE_PAYMENT_MODEL = "late_payment_model"
DORMANCY_MODEL = "dormancy_model"

# Lookback windows for payment counts, in days before the cutoff.
_LOOKBACK_DAYS = {"quarter": 92, "year": 365, "ever": None}
_COUNT_COLUMNS = [
    f"{metric}_{lookback}" for lookback in _LOOKBACK_DAYS for metric in ("paid", "late")
]


class PredictionPeriod(NamedTuple):
    """The inclusive date range to predict. Features use only payments before ``first_day``."""

    first_day: dt.date
    last_day: dt.date

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def earlier(self, periods: int) -> PredictionPeriod:
        return PredictionPeriod(
            *(day - dt.timedelta(self.days * periods) for day in self)
        )


def _aggregate_payment_history(period: PredictionPeriod) -> Column:
    """Aggregate total and late payment counts per lookback window and in the period (``ahead``), plus ``days_silent``."""
    payment_date = col("payment_date")
    cutoff = period.first_day
    before_cutoff = payment_date < cutoff
    lookback_filters = {
        name: (
            before_cutoff & (payment_date >= cutoff - dt.timedelta(days))
            if days
            else before_cutoff
        )
        for name, days in _LOOKBACK_DAYS.items()
    }
    counts = []
    for name, in_window in {
        **lookback_filters,
        "ahead": payment_date.between(*period),
    }.items():
        for metric in ("paid", "late"):
            counts.append(
                F.sum(when(in_window, col(metric)).otherwise(0)).alias(
                    f"{metric}_{name}"
                )
            )
    return struct(
        *counts,
        datediff(lit(cutoff), F.max(when(before_cutoff, payment_date))).alias(
            "days_silent"
        ),
    )


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("agreement_id", "payment_date").agg(
        F.sum("paid").alias("paid"), F.sum("late").alias("late")
    )


def _build_snapshots(
    payments: DataFrame, agreements: DataFrame, period: PredictionPeriod, history: int
) -> DataFrame:
    """Build a snapshot of each agreement for ``period`` (``periods_back`` 0) and ``history`` earlier periods.

    Snapshots are wide, so they are built only after payments are shuffled by agreement into fixed-size partitions.
    """
    periods = [period.earlier(periods_back) for periods_back in range(history + 1)]
    n_partitions = estimate_task_count(payments, agreements)
    late_flag = when(col("is_late"), 1).otherwise(0)
    counts = payments.select(
        "agreement_id", "payment_date", lit(1).alias("paid"), late_flag.alias("late")
    )
    payment_history = (
        repartition_for_grouping(
            counts, ["agreement_id"], n_partitions, _aggregate_daily_counts
        )
        .groupBy("agreement_id")
        .agg(array(*map(_aggregate_payment_history, periods)).alias("records"))
    )
    cutoffs = lit([snapshot_period.first_day for snapshot_period in periods])
    return (
        agreements.select(
            "agreement_id", "customer_id", "asset_type", "start_date", "end_date"
        )
        .repartition(n_partitions, "agreement_id")
        .join(payment_history, "agreement_id", "left")
        .select("*", posexplode(cutoffs).alias("periods_back", "cutoff"))
        .withColumn("record", get("records", col("periods_back")))
        .select("*", "record.*")
        .drop("records", "record")
    )


def _late_payment_log_odds(prefix: str = "") -> dict[str, Column]:
    """Return the log-odds of a late payment per lookback window, smoothed towards a 10% prior for small samples."""

    def log_odds(lookback: str) -> Column:
        late_count = null_to_zero(f"{prefix}late_{lookback}")
        paid_count = null_to_zero(f"{prefix}paid_{lookback}")
        return log((late_count + 0.3) / (paid_count - late_count + 2.7))

    return {
        f"{prefix}lateness_{lookback}": log_odds(lookback)
        for lookback in _LOOKBACK_DAYS
    }


def _train_and_score(
    features: DataFrame, outputs: OutputFolder, model_name: str, retrain: bool
) -> DataFrame:
    """Add ``probability`` to the current snapshots, first training on the historical ones if ``retrain`` is set."""
    if retrain:
        features = materialise(features)
        fit_and_save_classifier(
            features.filter((col("periods_back") > 0) & isnotnull("label")),
            outputs,
            model_name,
        )
    return with_probability(
        features.filter(col("periods_back") == 0), outputs, model_name
    )


def predict_late_payment(
    payments: DataFrame,
    agreements: DataFrame,
    customers: DataFrame,
    period: PredictionPeriod,
    outputs: OutputFolder,
    history: int = 2,
    retrain: bool = True,
) -> DataFrame:
    """Train and save a model, then predict ``late_probability`` for each agreement that paid in the previous period.

    ``paid_late`` is the actual outcome, or null if the period has no payments. It does not affect the prediction.
    """
    snapshots = _build_snapshots(
        payments, agreements, period, history if retrain else 0
    )
    snapshots = materialise(snapshots.filter(col("paid_ever") > 0))
    customer_features = (
        snapshots.groupBy("customer_id", "periods_back")
        .agg(*[F.sum(name).alias(f"customer_{name}") for name in _COUNT_COLUMNS])
        .join(
            customers.select("customer_id", "segment", "country"), "customer_id", "left"
        )
    )
    active_snapshots = snapshots.filter(col("days_silent") <= period.days)
    numeric_features = {
        **_late_payment_log_odds(),
        **_late_payment_log_odds("customer_"),
        "payments": log1p("paid_ever"),
        "silence": log1p("days_silent"),
    }
    features = lookup_join(
        active_snapshots, customer_features, ["customer_id", "periods_back"], "left"
    ).select(
        "agreement_id",
        "periods_back",
        when(col("paid_ahead") > 0, col("late_ahead") > 0).alias("label"),
        *build_feature_columns(
            numeric_features,
            {name: col(name) for name in ("asset_type", "segment", "country")},
        ),
    )
    scores = _train_and_score(features, outputs, LATE_PAYMENT_MODEL, retrain).select(
        "agreement_id", "probability", "label"
    )
    return scores.toDF("agreement_id", "late_probability", "paid_late")


def predict_dormancy(
    payments: DataFrame,
    agreements: DataFrame,
    customers: DataFrame,
    period: PredictionPeriod,
    outputs: OutputFolder,
    history: int = 4,
    retrain: bool = True,
) -> DataFrame:
    """Train and save a model, then predict each active customer's ``dormancy_probability`` (no payments in the period).

    An active customer paid in the previous period of equal length and has an agreement covering the whole
    prediction period. ``went_dormant`` is the actual outcome. It does not affect the prediction.
    """
    covers_period = (col("start_date") < col("cutoff")) & (
        datediff("end_date", "cutoff") >= period.days
    )
    days_since_payment = col("days_silent")
    missed_a_month = days_since_payment > 35
    paid_since_last_due = days_since_payment <= datediff(
        "cutoff", due_date(instalments_due_by(date_sub("cutoff", 1)))
    )
    customer_snapshots = (
        _build_snapshots(payments, agreements, period, history if retrain else 0)
        .groupBy("customer_id", "periods_back")
        .agg(
            *[F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "paid_ahead")],
            F.min(days_since_payment).alias("days_silent"),
            count_if(covers_period).alias("running"),
            count_if(covers_period & ~missed_a_month).alias("kept_up"),
            count_if(covers_period & paid_since_last_due).alias("up_to_date"),
        )
        .filter((days_since_payment <= period.days) & (col("running") > 0))
    )
    numeric_features = {
        **_late_payment_log_odds(),
        "none_up_to_date": col("up_to_date") == 0,
        "months_overdue": greatest(days_since_payment - 31, lit(0)) / 30,
        "missed_a_month": missed_a_month,
        "none_kept_up": col("kept_up") == 0,
        "kept_up": log1p("kept_up"),
        "running": log1p("running"),
        "payments": log1p("paid_ever"),
    }
    features = customer_snapshots.join(
        customers.select("customer_id", "segment"), "customer_id"
    ).select(
        "customer_id",
        "periods_back",
        (col("paid_ahead") == 0).alias("label"),
        *build_feature_columns(numeric_features, {"segment": col("segment")}),
    )
    scores = _train_and_score(features, outputs, DORMANCY_MODEL, retrain).select(
        "customer_id", "probability", "label"
    )
    return scores.toDF("customer_id", "dormancy_probability", "went_dormant")
