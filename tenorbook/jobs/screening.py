"""Split the agreement export into valid rows and rows that need manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, isnotnull, isnull, struct

from tenorbook.functions.columns import column
from tenorbook.functions.text import join_matching_names
from tenorbook.operators.cleaning import (
    clean_agreements,
    get_error_flag_columns,
    is_flagged,
)
from tenorbook.operators.reconciliation import check_ledger_rules
from tenorbook.sources.outputs import OutputFolder

ACCEPTED = "accepted_agreements"
QUARANTINED = "quarantined_agreements"
PUBLISHED = "published_agreements"
REJECTED = "rejected_agreements"


def quarantine_flagged(raw_agreements: DataFrame, outputs: OutputFolder) -> None:
    """Write cleaned valid rows, and quarantine flagged rows in raw form with their ``reasons`` for correction."""
    cleaned = clean_agreements(
        raw_agreements.withColumn(
            "_original", struct(*map(column, raw_agreements.columns))
        )
    )
    # The generator blocks predicate pushdown, which would re-parse the dates for every flag in the filter.
    cleaned = cleaned.select(inline(array(struct("*"))))
    reasons = join_matching_names(
        {flag: column(flag) for flag in get_error_flag_columns(cleaned)}
    )
    outputs.replace(ACCEPTED, cleaned.filter(~is_flagged(cleaned)).drop("_original"))
    outputs.replace(
        QUARANTINED,
        cleaned.filter(is_flagged(cleaned)).select(
            "_original.*", reasons.alias("reasons")
        ),
    )


def publish_agreements(
    raw_agreements: DataFrame, customers: DataFrame, outputs: OutputFolder
) -> None:
    """Publish rows that pass the ledger's key, length and customer checks, and write rejects with a ``reason``."""
    checked = check_ledger_rules(raw_agreements, customers)
    outputs.replace(REJECTED, checked.filter(isnotnull("reason")))
    outputs.replace(PUBLISHED, checked.filter(isnull("reason")).drop("reason"))
