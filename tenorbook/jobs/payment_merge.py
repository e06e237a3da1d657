"""Insert-only merge of the payment feed into the stored payment table."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, struct

from tenorbook.functions.dates import month_start
from tenorbook.functions.numbers import sum_or_zero
from tenorbook.functions.text import join_matching_names
from tenorbook.sources.batch_tables import AppendTable
from tenorbook.sources.outputs import OutputFolder
from tenorbook.sources.pruning import likely_matches
from tenorbook.sources.workspace import materialise

PAYMENTS = "payments_by_month"
CONFLICTS = "payment_conflicts"

_DETAIL_COLUMNS = ("agreement_id", "payment_date", "amount_paid", "is_late")
_VERSION_SCHEMA = "struct<agreement_id:string,payment_date:date,amount_paid:decimal(12,2),is_late:boolean>"


def _rebalance_by_month(payments: DataFrame, from_feed: bool) -> DataFrame:
    """Tag payments by source and rebalance by month, so small months get one file and large ones span many tasks."""
    tagged = payments.select(
        "payment_id", *_DETAIL_COLUMNS, lit(from_feed).alias("from_feed")
    )
    return tagged.withColumn("payment_month", month_start("payment_date")).hint(
        "rebalance", "payment_month"
    )


def _diff_payments(payments: DataFrame, payment_feed: DataFrame, how: str) -> DataFrame:
    """Return payments whose ``feed`` version differs from the ``stored`` version.

    Ids increase over time, so filtering on the feed's id range lets the scan skip most historical files.
    """
    feed = (
        payment_feed.withColumn("payment_date", col("paid_at").cast("date"))
        .select("payment_id", *_DETAIL_COLUMNS)
        .distinct()
        .select("payment_id", struct(*_DETAIL_COLUMNS).alias("feed"))
    )
    in_range = col("payment_id").between(
        *payment_feed.agg(F.min("payment_id"), F.max("payment_id")).first()
    )
    stored = likely_matches(payments.filter(in_range), payment_feed, ["payment_id"])
    joined = feed.join(
        stored.select("payment_id", struct(*_DETAIL_COLUMNS).alias("stored")),
        "payment_id",
        how,
    )
    return joined.filter(~col("feed").eqNullSafe(col("stored")))


def _format_conflicts(conflicts: DataFrame) -> DataFrame:
    diff_flags = {
        name: ~col(f"stored.{name}").eqNullSafe(col(f"feed.{name}"))
        for name in _DETAIL_COLUMNS
    }
    versions = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in _DETAIL_COLUMNS
        for side in ("stored", "feed")
    ]
    return conflicts.select(
        "payment_id",
        join_matching_names(diff_flags).alias("differing_columns"),
        *versions,
    )


def find_feed_conflicts(payments: DataFrame, payment_feed: DataFrame) -> DataFrame:
    """Return the ``PaymentTable.conflicts`` that merging the feed would produce, using one join and no writes."""
    return _format_conflicts(_diff_payments(payments, payment_feed, "inner"))


class PaymentTable:
    """Payments partitioned by month, with a ``from_feed`` flag recording each row's source."""

    def __init__(self, outputs: OutputFolder) -> None:
        self.outputs = outputs
        self._conflicts = AppendTable(
            outputs,
            CONFLICTS,
            f"payment_id bigint, stored {_VERSION_SCHEMA}, feed {_VERSION_SCHEMA}",
        )

    def create(self, payments: DataFrame) -> None:
        """Initialise the table from the posted payments if it does not exist."""
        if not self.outputs.has(PAYMENTS):
            self.outputs.replace(
                PAYMENTS,
                _rebalance_by_month(payments, from_feed=False),
                ["payment_month"],
            )

    def merge(self, batch: str, payment_feed: DataFrame) -> None:
        """Append a batch's new payments and record both versions of any that conflict with the table.

        Existing files are never rewritten. New payments are identified by comparing against the table itself, so
        a retry after an interruption inserts only the remaining rows.
        """
        diff = materialise(
            _diff_payments(self.outputs.read(PAYMENTS), payment_feed, "left")
        )
        self._conflicts.append(batch, diff.filter(isnotnull("stored")))
        inserts = _rebalance_by_month(
            diff.filter(isnull("stored")).select("payment_id", "feed.*"), from_feed=True
        )
        # Use a fresh attempt id so this write cannot commit task files left behind by an interrupted run.
        writer = inserts.write.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
        )
        writer.partitionBy("payment_month").mode("append").parquet(
            self.outputs.path(PAYMENTS)
        )

    def conflicts(self) -> DataFrame:
        """Return distinct conflicts with their ``differing_columns`` and the ``stored_*`` and ``feed_*`` values."""
        return _format_conflicts(self._conflicts.read()).distinct()

    def monthly_totals(self) -> DataFrame:
        """Return the payment, feed insert and conflict counts and the total amount paid for each month."""
        conflicts = self.conflicts().select(
            month_start("stored_payment_date").alias("payment_month")
        )
        return (
            self.outputs.read(PAYMENTS)
            .unionByName(
                conflicts.withColumn("is_conflict", lit(True)), allowMissingColumns=True
            )
            .groupBy("payment_month")
            .agg(
                count("from_feed").alias("payment_count"),
                count_if("from_feed").alias("inserted_count"),
                count("is_conflict").alias("conflict_count"),
                sum_or_zero("amount_paid").alias("amount_paid"),
            )
        )
