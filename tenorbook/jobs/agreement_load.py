"""ETL job that turns the legacy export into cleaned agreements, risk scores, an export by asset type and a summary."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, regexp_substr

from tenorbook.functions.numbers import TOTAL_TYPE, null_to_zero, sum_or_zero
from tenorbook.operators.cleaning import clean_agreements, is_flagged
from tenorbook.operators.exposure import risk_scores
from tenorbook.operators.skew import lookup_join
from tenorbook.reports.text import run_count_conditions, run_summary_from_counts
from tenorbook.sources import export_files, files
from tenorbook.sources.asset_folders import AssetTypeExport
from tenorbook.sources.databases import (
    LOCATION_SETTING,
    Store,
    TrackedTables,
    configured_store,
)
from tenorbook.sources.outputs import OutputFolder
from tenorbook.sources.workspace import empty_table

logger = logging.getLogger(__name__)

QUARANTINE = "malformed_lines"
RAW = "raw_agreements"
PROCESSED = "processed_agreements"
SCORES = "risk_scores"
EXPORT = "by_asset_type"
SUMMARY = "run_summary"

# Direct and transitive dependents of each output.
_DOWNSTREAM_TABLES = {
    RAW: (PROCESSED, SCORES, EXPORT, SUMMARY),
    PROCESSED: (SCORES, EXPORT, SUMMARY),
    SCORES: (SUMMARY,),
}


class StageOrderError(RuntimeError):
    """Raised when a required upstream output is missing or stale."""


class AgreementLoad:
    """Multi-stage agreement load that writes its outputs under one location.

    Each stage persists its output, so stages can run in separate sessions without recomputation. Before a
    stage overwrites its output, all downstream outputs are marked stale. This prevents an interrupted run
    from leaving old outputs that could be mistaken for, or mixed with, new ones.

    If a store is passed or configured on the session (see ``configured_store``), the raw, processed and score tables
    are written there instead, and only file outputs remain under the location. With ``export_csv``, the export by
    asset type is written as CSV for use in spreadsheets.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        export_csv: bool = False,
        store: Store | None = None,
    ) -> None:
        self.spark, self._export_csv = spark, export_csv
        self.outputs = OutputFolder(spark, location)
        if store is None and spark.conf.get(LOCATION_SETTING, None):
            store = configured_store(spark)
        self.tables = (
            self.outputs if store is None else TrackedTables(store, self.outputs)
        )
        self.by_asset_type = AssetTypeExport(self.outputs, EXPORT)

    def run(self, source: str | DataFrame) -> None:
        """Run all stages on a directory of CSV export files or a DataFrame of raw agreements."""
        self.seed(source)
        self.resume()

    def resume(self) -> None:
        """Run the stages that the last run did not finish."""
        stages = {
            PROCESSED: self.process,
            SCORES: self.score,
            EXPORT: self.export,
            SUMMARY: self.summarise,
        }
        for output, stage in stages.items():
            if not self._home_of(output).has(output):
                stage()

    def seed(self, source: str | DataFrame) -> None:
        """Overwrite the raw table and the quarantine table of malformed CSV lines."""
        if isinstance(source, DataFrame):
            raw = source
            malformed = empty_table(self.spark, export_files.LINES_SCHEMA)
        else:
            if files.is_within(self.spark, self.outputs.location, source):
                raise ValueError(
                    f"The outputs in {self.outputs.location} would be read as part of {source}."
                )
            lines = export_files.read_lines(self.spark.read, source)
            raw = export_files.parse_records(lines).drop("file_name")
            malformed = export_files.malformed_lines(lines)
        self.outputs.refuse_as_source(RAW, raw)
        self._outdate(RAW)
        quarantined_count = self.outputs.replace(QUARANTINE, malformed)
        logger.info(
            "seed: loaded %d rows and quarantined %d lines.",
            self.tables.replace(RAW, raw),
            quarantined_count,
        )

    def extract(self) -> DataFrame:
        """Read the raw agreements table."""
        return self._output_of("seed", RAW)

    def process(self) -> None:
        """Clean and flag the raw agreements, and overwrite the processed table."""
        cleaned = clean_agreements(self.extract())
        self._outdate(PROCESSED)
        logger.info(
            "process: cleaned %d rows.",
            self.tables.replace(
                PROCESSED, cleaned, tallies=run_count_conditions(cleaned)
            ),
        )

    def score(self) -> None:
        """Compute risk scores and overwrite the score table."""
        scores = risk_scores(self._output_of("process", PROCESSED))
        self._outdate(SCORES)
        logger.info("score: scored %d customers.", self.tables.replace(SCORES, scores))

    def export(self) -> None:
        """Overwrite the export by asset type."""
        exported_count = self.by_asset_type.replace(
            self._output_of("process", PROCESSED), self._export_csv
        )
        logger.info("export: exported %d rows.", exported_count)

    def summarise(self) -> None:
        """Overwrite the text summary of the run."""
        counts = self._finished("process", PROCESSED).tallies(PROCESSED)
        summary = run_summary_from_counts(counts, self._output_of("score", SCORES))
        logger.info("summarise: wrote %d lines.", summary.write(self.outputs, SUMMARY))

    def customer_totals(self) -> DataFrame:
        """Return each customer's stored risk score with their processed, flagged and exported row counts."""
        processed = self._output_of("process", PROCESSED)
        processed_counts = processed.groupBy("customer_id").agg(
            count("*").alias("record_count"),
            count_if(is_flagged(processed)).alias("flagged_count"),
        )
        exported_counts = (
            self.by_asset_type.read()
            .groupBy("customer_id")
            .agg(count("*").alias("exported_count"))
        )
        return (
            self._output_of("score", SCORES)
            .join(processed_counts, "customer_id")
            .join(exported_counts, "customer_id", "left")
            .withColumn("exported_count", null_to_zero("exported_count"))
        )

    def exported_with_exposure(self) -> DataFrame:
        """Left join the exported rows to the score table to add each customer's ``total_exposure``."""
        exported = self.by_asset_type.read()
        scores = self._output_of("score", SCORES).select(
            "customer_id", "total_exposure"
        )
        processed = self._output_of("process", PROCESSED)
        joined = lookup_join(
            exported, scores, ["customer_id"], "left", sample_from=processed
        )
        return joined.select(*exported.columns, "total_exposure")

    def control_totals(self) -> DataFrame:
        """Return row counts and amounts per ``output`` for reconciliation, to check that all come from the same run."""
        null_type = lit(None).cast("string")
        null_amount = lit(None).cast(TOTAL_TYPE)
        aggregates = [count("*"), sum_or_zero("monthly_payment")]
        reported_count = regexp_substr(
            "line", lit(r"(?<=\ATotal records processed: )\d+\z")
        ).cast("bigint")
        totals = {
            "processed": self._output_of("process", PROCESSED)
            .groupBy("asset_type")
            .agg(*aggregates),
            "export": self.by_asset_type.read().groupBy("asset_type").agg(*aggregates),
            "scores": self._output_of("score", SCORES).agg(
                null_type, count("*"), sum_or_zero("total_exposure")
            ),
            "summary": self._output_of("summarise", SUMMARY).agg(
                null_type, F.max(reported_count), null_amount
            ),
        }
        labelled_totals = [
            df.toDF("asset_type", "row_count", "amount").select(
                lit(output).alias("output"), "*"
            )
            for output, df in totals.items()
        ]
        return reduce(DataFrame.union, labelled_totals)

    def _home_of(self, name: str) -> OutputFolder | TrackedTables:
        return self.tables if name in (RAW, PROCESSED, SCORES) else self.outputs

    def _finished(self, stage: str, name: str) -> OutputFolder | TrackedTables:
        if not self._home_of(name).has(name):
            raise StageOrderError(
                f"There is no up-to-date {name} in {self.outputs.location}: run {stage}() first."
            )
        return self._home_of(name)

    def _output_of(self, stage: str, name: str) -> DataFrame:
        return self._finished(stage, name).read(name)

    def _outdate(self, name: str) -> None:
        for output in reversed((name, *_DOWNSTREAM_TABLES[name])):
            self._home_of(output).mark_stale(output)


def run_agreement_load(
    spark: SparkSession, source_path: str, location: str, export_csv: bool = False
) -> AgreementLoad:
    """Load the CSV export at ``source_path`` into ``location``, overwriting the outputs of any previous run."""
    job = AgreementLoad(spark, location, export_csv)
    job.run(source_path)
    return job
