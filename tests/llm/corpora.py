"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from tenorbook.llm import plans
from tests.helpers import assert_same_rows, rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Patterns that detect Python execution and cross joins in a physical plan.
PYTHON_STEP = re.compile("EvalPython|InArrow|InPandas|ExistingRDD")
CROSS_JOIN = re.compile("CartesianProduct|NestedLoopJoin")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words: int, vocabulary: int = 10**6) -> str:
    """Generate ``n_words`` random words. A small vocabulary makes repeats likely."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def random_clean_text(seed, n_words: int) -> str:
    """Generate ``n_words`` random alphabetic words that pass text quality checks."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return the text after ``n_edits`` random word replacements."""
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, records: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, records).repartition(partitions)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus some with edge-case types."""
    edge_case_columns = {
        "row": create_map(lit("k"), lit(1)),
        "_salt": lit("mine"),
        "a.b": lit(None),
    }
    return df.withColumns(
        {**edge_case_columns, **{name: lit("mine") for name in names}}
    )


def assert_passed_through(df: DataFrame, *names: str) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged."""
    actual_df = df.select(
        col("row")["k"], col("`a.b`").isNull(), "_salt", *names
    ).distinct()
    assert rows(actual_df) == [(1, True, "mine", *["mine"] * len(names))]


def assert_plan_matches_sql(
    spark: SparkSession, data_dir: str, plan_name: str, table_name: str = "documents"
) -> DataFrame:
    """Assert that the plan's result matches its reference SQL, and return the result."""
    result = getattr(plans, plan_name)(spark, data_dir)
    actual = result.toArrow()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(plans.get_reference_sql(plan_name)).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in arrow_table.to_pylist()]
            for arrow_table in (actual, expected)
        )
    )
    return result
