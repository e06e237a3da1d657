"""Standardise values that still differ only in case or padding after cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, trim, upper, when

from tenorbook.functions.columns import column
from tenorbook.functions.text import join_matching_names
from tenorbook.operators.skew import lookup_join
from tenorbook.sources.workspace import materialise

CODE_COLUMNS = ("asset_type", "currency", "status")


def _normalised_key(column_name: str) -> Column:
    return upper(trim(column_name)).alias("_folded")


def _most_common_spellings(agreements: DataFrame) -> DataFrame:
    """Return the most common ``spelling`` per ``column_name`` and normalised key, taking the smallest on ties."""
    most_common = F.min(struct(-col("count"), "spelling"))["spelling"]
    return (
        agreements.unpivot([], list(CODE_COLUMNS), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .count()
        .groupBy("column_name", _normalised_key("spelling"))
        .agg(most_common.alias("spelling"))
    )


def _canonical_customer_ids(customers: DataFrame) -> DataFrame:
    """Map each normalised customer id to its canonical ``spelling``, or to null if it is ambiguous."""
    spelling = when(count("*") == 1, F.min("customer_id"))
    return customers.groupBy(_normalised_key("customer_id")).agg(
        spelling.alias("spelling")
    )


def harmonise_spellings(agreements: DataFrame, customers: DataFrame) -> DataFrame:
    """Standardise customer ids to match the customer table, and codes to their most common spelling.

    All rows are kept, and ambiguous customer ids are left unchanged. No list of valid codes has to be maintained.
    ``respelled_columns`` lists the columns changed in each row.
    """
    code_spellings = materialise(_most_common_spellings(agreements))
    lookups = {"customer_id": _canonical_customer_ids(customers)}
    lookups |= {
        name: code_spellings.filter(col("column_name") == name) for name in CODE_COLUMNS
    }
    joined = agreements
    for name, lookup in lookups.items():
        joined = lookup_join(
            joined.withColumn("_folded", _normalised_key(name)),
            lookup.select("_folded", col("spelling").alias(f"_usual_{name}")),
            ["_folded"],
            "left",
            sample_from=agreements.select(_normalised_key(name)),
        )
    changed_columns = join_matching_names(
        {name: col(f"_usual_{name}") != col(name) for name in lookups}
    )
    return (
        joined.withColumn("respelled_columns", changed_columns)
        .withColumns({name: coalesce(f"_usual_{name}", name) for name in lookups})
        .select(*map(column, agreements.columns), "respelled_columns")
    )
