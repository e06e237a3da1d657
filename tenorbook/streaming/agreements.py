"""Streaming jobs for incoming agreement export files and the agreement change log."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from tenorbook.jobs.change_merge import RiskScoreTable
from tenorbook.operators.cleaning import (
    clean_agreements,
    get_error_flag_columns,
    flag_counts,
)
from tenorbook.sources import export_files
from tenorbook.sources.batch_tables import AppendTable, UpsertTable
from tenorbook.sources.book import CLEANED_SCHEMA
from tenorbook.sources.outputs import OutputFolder
from tenorbook.streaming.feeds import CHANGES, EXPORT_FILES
from tenorbook.streaming.job import StreamJob, deduplicate_by_id


class ExportCleaner(StreamJob):
    """Cleans incoming CSV export files, appending records to one table and malformed lines to a quarantine table."""

    streams = (EXPORT_FILES,)
    has_state = False

    def __init__(self, outputs: OutputFolder) -> None:
        super().__init__(outputs)
        self.cleaned = AppendTable(
            outputs, "cleaned_agreements", f"file_name string, {CLEANED_SCHEMA}"
        )
        self.quarantine = AppendTable(
            outputs, "quarantined_lines", export_files.LINES_SCHEMA
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        self.cleaned.append(
            batch_id, clean_agreements(export_files.parse_records(batch_df))
        )
        self.quarantine.append(batch_id, export_files.malformed_lines(batch_df))

    def result(self) -> DataFrame:
        """Return all cleaned records so far, with their error flags and ``file_name``."""
        return self.cleaned.read().drop("batch")


class ErrorMonitor(StreamJob):
    """Counts flagged changes by received date to detect drops in the legacy system's data quality."""

    streams = (CHANGES,)
    output_mode = "update"
    _SCHEMA = (
        "received_day date, change_count bigint, date_errors bigint, date_logic_errors bigint, "
        "payment_errors bigint, flagged_count bigint, missing_customers bigint"
    )

    def __init__(self, outputs: OutputFolder, alert_threshold: float = 0.10) -> None:
        super().__init__(outputs)
        self._daily = UpsertTable(
            outputs, "daily_errors", self._SCHEMA, ["received_day"]
        )
        self._alert_share = Decimal(str(alert_threshold))

    def transform(self, changes_df: DataFrame) -> DataFrame:
        upserts_df = changes_df.filter(~col("is_deleted")).withColumn(
            "no_customer", isnull("customer_id")
        )
        cleaned_df = clean_agreements(upserts_df).withColumn(
            "received_day", col("received_at").cast("date")
        )
        return (
            deduplicate_by_id(
                cleaned_df.select(
                    "change_id",
                    "received_day",
                    "no_customer",
                    *get_error_flag_columns(cleaned_df),
                ),
                "change_id",
            )
            .groupBy("received_day")
            .agg(
                count("*").alias("change_count"),
                *flag_counts(cleaned_df),
                count_if("no_customer").alias("missing_customers"),
            )
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        self._daily.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return daily counts, with ``is_alert`` set where the fraction of flagged changes exceeds the threshold."""
        is_alert = col("flagged_count") > col("change_count") * self._alert_share
        return self._daily.read().withColumn("is_alert", is_alert)


class RiskScorer(StreamJob):
    """Updates risk scores as agreements are inserted, updated, reassigned and deleted.

    The stored agreements are the only state, so duplicate and late changes need no extra handling.
    """

    streams = (CHANGES,)
    static_tables = ("agreements",)
    has_state = False

    def __init__(self, outputs: OutputFolder, agreements: DataFrame) -> None:
        super().__init__(outputs)
        self._scores = RiskScoreTable(outputs)
        self._scores.create(agreements)

    def transform(self, changes_df: DataFrame) -> DataFrame:
        return changes_df

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        self._scores.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the risk score of each customer with at least one agreement."""
        return self._scores.read()
