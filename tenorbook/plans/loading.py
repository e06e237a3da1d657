"""Plans for CSV ingestion, the agreement ETL load, named tables and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenorbook.jobs.agreement_load import AgreementLoad, run_agreement_load
from tenorbook.operators.cleaning import clean_agreements
from tenorbook.sources.asset_folders import AssetTypeExport
from tenorbook.sources.book import Book
from tenorbook.sources.databases import configured_store
from tenorbook.sources.export_files import (
    malformed_lines,
    read_agreements_csv,
    restore_archive,
)
from tenorbook.sources.outputs import MAX_WORKSHEET_ROWS, OutputFolder
from tenorbook.sources.workspace import new_folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export files with the declared schema.

    Use this to preview a delivery before loading it. Header, blank and malformed lines are skipped.
    """
    return read_agreements_csv(spark, restore_archive(Book(spark, data_dir)))


def seed_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export files into a raw table and return that table.

    This is the load's first stage. Values are stored as delivered, so cleaning can be rerun without the files.
    """
    load = AgreementLoad(spark, new_folder(spark, "load"))
    load.seed(restore_archive(Book(spark, data_dir)))
    return load.extract()


def malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed CSV export lines that the load rejects, with their file names.

    These lines are not loaded into any table, so the sender must correct and resend them.
    """
    return malformed_lines(Book(spark, data_dir).agreement_export_lines.drop("line_no"))


def agreement_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load on the CSV export files and return per-customer totals from its outputs.

    The score comes from the score table, the record and flag counts from the processed table and ``exported_count``
    from the export, so the outputs can be reconciled in a single row.
    """
    load = run_agreement_load(
        spark, restore_archive(Book(spark, data_dir)), new_folder(spark, "load")
    )
    return load.customer_totals()


def agreement_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery with a full load, an interrupted load and a restart, and return the control totals.

    The first load reads the CSV files and the later ones read the staged table. The totals must match the staged
    table alone; any difference indicates stale or duplicate rows.
    """
    book = Book(spark, data_dir)
    location = new_folder(spark, "load")
    run_agreement_load(spark, restore_archive(book), location)

    interrupted_load = AgreementLoad(spark, location)
    interrupted_load.seed(book.raw_agreements)
    interrupted_load.process()

    restarted_load = AgreementLoad(spark, location)
    restarted_load.run(book.raw_agreements)
    return restarted_load.control_totals()


def agreement_store_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the load twice in the configured store, and return its spreadsheet export with each customer's exposure.

    The raw, processed and score tables are named tables that other systems can query; other tables in the store are
    not modified. The CSV sheets, the quarantine and the summary are written as files. The second run must fully
    overwrite the first.
    """
    source = restore_archive(Book(spark, data_dir))
    store = configured_store(spark)
    load = AgreementLoad(
        spark, location or new_folder(spark, "load"), export_csv=True, store=store
    )
    load.run(source)
    load.run(source)
    return load.exported_with_exposure()


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw agreements to a named table, overwrite it with the cleaned agreements, and read it back.

    Both the data and the schema are replaced, which makes a load idempotent.
    """
    raw = Book(spark, data_dir).raw_agreements
    store = configured_store(spark)
    store.replace("staged_agreements", raw)
    store.replace("staged_agreements", clean_agreements(raw))
    return store.read("staged_agreements")


def table_scan(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = (
        "agreement_id",
        "customer_id",
        "monthly_payment",
        "status",
    ),
) -> DataFrame:
    """Write the raw agreements to the configured store and read back the selected columns.

    The table is written twice to demonstrate overwrite semantics. The store can be a folder, the catalog or a
    database; see ``configured_store``.
    """
    raw = Book(spark, data_dir).raw_agreements
    store = configured_store(spark)
    store.replace("staged_agreements", raw)
    store.replace("staged_agreements", raw)
    return store.read("staged_agreements", columns)


def export_by_asset_type(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_csv: bool = False,
) -> DataFrame:
    """Export the cleaned agreements partitioned by asset type and read them back.

    Each product team can then fetch just its own folder. Rows without an asset type go to a separate folder.
    """
    export = AssetTypeExport(OutputFolder.given_or_fresh(spark, location))
    export.replace(clean_agreements(Book(spark, data_dir).raw_agreements), as_csv)
    return export.read()


def export_table(
    spark: SparkSession,
    data_dir: str,
    rows_per_file: int = MAX_WORKSHEET_ROWS,
    location: str | None = None,
) -> DataFrame:
    """Export the customer accounts as CSV files that each fit in a worksheet, and read them back.

    Unlike Spark's CSV defaults, this preserves leading and trailing whitespace, line breaks and the distinction
    between nulls and empty strings.
    """
    outputs = OutputFolder.given_or_fresh(spark, location)
    outputs.replace_csv(
        "customer_accounts",
        Book(spark, data_dir).customer_accounts,
        rows_per_file=rows_per_file,
    )
    return outputs.read("customer_accounts")
