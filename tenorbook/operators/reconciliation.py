"""Integrity checks and reconciliation for the legacy export and the ledger."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    split,
    struct,
    when,
)

from tenorbook.functions.numbers import null_to_zero, ratio, sum_or_zero
from tenorbook.functions.terms import UNKNOWN_CUSTOMER, customer_or_unknown, has_status
from tenorbook.functions.text import join_matching_names
from tenorbook.operators.cleaning import (
    clean_agreements,
    drop_time_of_day,
    fill_customer_id,
    normalise_case,
)
from tenorbook.operators.skew import lookup_join, estimate_task_count
from tenorbook.session import temporary_settings
from tenorbook.sources.book import AGREEMENT_COLUMNS
from tenorbook.sources.pruning import fits_broadcast, likely_matches
from tenorbook.sources.workspace import materialise

# Maximum string lengths allowed by the ledger schema.
LEDGER_TEXT_LIMITS = {
    "agreement_id": 20,
    "customer_id": 20,
    "asset_type": 20,
    "currency": 3,
    "status": 20,
}

_COMPARED_COLUMNS = AGREEMENT_COLUMNS[1:]


def _value_ranges() -> list[Column]:
    """Build min and max aggregates for each compared column. Values are wrapped in a struct so nulls are included."""
    return [
        agg_func(struct(name)).alias(f"{prefix}_{name}")
        for name in _COMPARED_COLUMNS
        for prefix, agg_func in (("least", F.min), ("greatest", F.max))
    ]


def _find_duplicate_ids(agreements: DataFrame) -> DataFrame:
    """Return duplicate agreement ids, materialised so that joins are planned from their actual size."""
    id_counts = (
        agreements.filter(isnotnull("agreement_id")).groupBy("agreement_id").count()
    )
    return materialise(id_counts.filter(col("count") > 1).select("agreement_id"))


def duplicate_agreement_ids(raw_agreements: DataFrame) -> DataFrame:
    """Report duplicate ids with their version counts before and after cleaning and the columns that differ.

    Only rows with duplicate ids are cleaned and compared, and groups are never collected into a list.
    """
    duplicates = lookup_join(
        raw_agreements,
        _find_duplicate_ids(raw_agreements),
        ["agreement_id"],
        "left_semi",
    )
    raw_versions = duplicates.groupBy(*AGREEMENT_COLUMNS).agg(
        count("*").alias("row_count")
    )
    clean_versions = (
        clean_agreements(raw_versions)
        .groupBy(*AGREEMENT_COLUMNS)
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("raw_versions"))
    )
    per_id = clean_versions.groupBy("agreement_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("raw_versions").alias("raw_versions"),
        count("*").alias("clean_versions"),
        *_value_ranges(),
    )
    diff_columns = join_matching_names(
        {
            name: col(f"least_{name}") != col(f"greatest_{name}")
            for name in _COMPARED_COLUMNS
        }
    )
    return per_id.select(
        "agreement_id",
        "row_count",
        "raw_versions",
        "clean_versions",
        diff_columns.alias("differing_columns"),
    )


def export_ledger_reconciliation(
    raw_agreements: DataFrame, agreements: DataFrame
) -> DataFrame:
    """Compare the cleaned export with the ledger: ``match``, ``differs``, ``export_only`` or ``ledger_only``.

    All export rows for an id match the ledger on a column if and only if their min and max both do, so
    the export is aggregated to one row per id before the join.
    """
    export_summary = (
        drop_time_of_day(
            clean_agreements(raw_agreements.filter(isnotnull("agreement_id")))
        )
        .groupBy("agreement_id")
        .agg(count("*").alias("export_rows"), *_value_ranges())
    )
    ledger = fill_customer_id(normalise_case(agreements)).withColumn(
        "in_ledger", lit(True)
    )

    def differs_from_ledger(name: str) -> Column:
        ledger_value = struct(name)
        return col("in_ledger") & (
            (col(f"least_{name}") != ledger_value)
            | (col(f"greatest_{name}") != ledger_value)
        )

    outcome = (
        when(isnull("export_rows"), "ledger_only")
        .when(isnull("in_ledger"), "export_only")
        .when(col("differing_columns") == "", "match")
        .otherwise("differs")
    )
    return (
        export_summary.join(ledger, "agreement_id", "full")
        .withColumn(
            "differing_columns",
            join_matching_names(
                {name: differs_from_ledger(name) for name in _COMPARED_COLUMNS}
            ),
        )
        .withColumn("outcome", outcome)
        .select(
            "agreement_id",
            "outcome",
            null_to_zero("export_rows").alias("export_rows"),
            "differing_columns",
        )
    )


def legacy_score_reconciliation(raw_agreements: DataFrame) -> DataFrame:
    """Return customers whose risk score differs from the legacy program's.

    The legacy program matches only the lower-case status ``active``, and counts those agreements even when their
    monthly payment is null.
    """
    is_legacy_active = col("status") == "active"
    is_active = has_status("active")
    payment = col("monthly_payment")
    scores = raw_agreements.groupBy(customer_or_unknown()).agg(
        sum_or_zero(when(is_legacy_active, payment)).alias("legacy_total"),
        count_if(is_legacy_active).alias("legacy_count"),
        sum_or_zero(when(is_active, payment)).alias("total_exposure"),
        count(when(is_active, payment)).alias("agreement_count"),
    )
    is_mismatch = (col("legacy_total") != col("total_exposure")) | (
        col("legacy_count") != col("agreement_count")
    )
    return scores.filter(is_mismatch).select(
        "customer_id",
        "legacy_total",
        "legacy_count",
        ratio("legacy_total", "legacy_count").alias("legacy_avg"),
        "total_exposure",
        "agreement_count",
        ratio("total_exposure", "agreement_count").alias("avg_exposure"),
    )


def check_ledger_rules(raw_agreements: DataFrame, customers: DataFrame) -> DataFrame:
    """Convert export rows to the ledger schema, deduplicate them and add a rejection ``reason`` (null if valid).

    The reason is the first that applies of ``missing_id``, ``too_long``, ``unknown_customer`` and
    ``conflicting_id``. The last applies to all rows that pass the other rules but still share an id.
    """
    nullable_customer_id = nullif(col("customer_id"), lit(UNKNOWN_CUSTOMER))
    normalised = drop_time_of_day(clean_agreements(raw_agreements)).withColumn(
        "customer_id", nullable_customer_id
    )
    known_customers = customers.select("customer_id", lit(True).alias("is_known"))
    is_too_long = reduce(
        operator.or_,
        [length(name) > limit for name, limit in LEDGER_TEXT_LIMITS.items()],
    )
    reason = (
        when(isnull("agreement_id"), "missing_id")
        .when(is_too_long, "too_long")
        .when(isnotnull("customer_id") & isnull("is_known"), "unknown_customer")
    )
    validated = materialise(
        lookup_join(
            normalised.select(*AGREEMENT_COLUMNS),
            known_customers,
            ["customer_id"],
            "left",
        )
        .select(*AGREEMENT_COLUMNS, reason.alias("reason"))
        .distinct()
    )
    conflicts = _find_duplicate_ids(validated.filter(isnull("reason"))).withColumn(
        "conflict", lit("conflicting_id")
    )
    return lookup_join(validated, conflicts, ["agreement_id"], "left").select(
        *AGREEMENT_COLUMNS, coalesce("reason", "conflict").alias("reason")
    )


def _find_suspect_payments(
    payments: DataFrame, terms: DataFrame, has_violation: Column
) -> DataFrame:
    """Return a superset of the payments that violate a rule, shuffling only agreement ids and dates.

    A shuffle hash join avoids sorting the payments. Its hash table of agreements cannot spill, so the partition
    count scales with the number of agreements and AQE partition coalescing is disabled.
    """
    spark = payments.sparkSession
    keys = ["agreement_id", "payment_date"]
    joined = lookup_join(
        payments.select(keys), terms.hint("shuffle_hash"), ["agreement_id"], "left"
    )
    num_partitions = max(
        estimate_task_count(terms), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings, override=True):
        violating_keys = materialise(joined.filter(has_violation).select(keys))
    return materialise(likely_matches(payments, violating_keys, keys))


def ledger_integrity_audit(
    customers: DataFrame, agreements: DataFrame, payments: DataFrame
) -> DataFrame:
    """Report orphaned agreements and payments, and payments dated outside their agreement's term."""
    agreement_amounts = agreements.select(
        "agreement_id", "customer_id", col("monthly_payment").alias("amount")
    )
    agreement_violations = lookup_join(
        agreement_amounts, customers.select("customer_id"), ["customer_id"], "left_anti"
    ).select(
        when(isnull("customer_id"), "no_customer")
        .otherwise("unknown_customer")
        .alias("rule"),
        "agreement_id",
        lit(None).cast("bigint").alias("payment_id"),
        "amount",
    )
    rules = {
        "no_agreement": isnull("agreement_id"),
        "unknown_agreement": isnotnull("agreement_id") & isnull("is_known"),
        "before_start": col("payment_date") < col("start_date"),
        "after_end": col("payment_date") > col("end_date"),
    }
    terms = agreements.select(
        "agreement_id", "start_date", "end_date", lit(True).alias("is_known")
    )
    payment_rows = payments.select(
        "agreement_id", "payment_id", "payment_date", col("amount_paid").alias("amount")
    )
    has_violation = reduce(operator.or_, rules.values())
    candidates = (
        payment_rows
        if fits_broadcast(terms)
        else _find_suspect_payments(payment_rows, terms, has_violation)
    )
    payment_violations = (
        lookup_join(candidates, terms, ["agreement_id"], "left")
        .filter(has_violation)
        .select(
            explode(split(join_matching_names(rules), ",")).alias("rule"),
            "agreement_id",
            "payment_id",
            "amount",
        )
    )
    return agreement_violations.unionByName(payment_violations)
