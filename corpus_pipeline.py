"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All stages except the last
preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tenorbook.functions.columns import column
from tenorbook.llm import bpe
from tenorbook.llm.corpus import WORD_PATTERN, read_table, store, unpack
from tenorbook.llm.jaccard import drop_near_duplicates
from tenorbook.llm.lines import delete_repeated_lines
from tenorbook.llm.mixing import mix_sources
from tenorbook.llm.plans import VOCABULARY, rotating_weights
from tenorbook.llm.quality import filter_passing_documents


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return filter_passing_documents(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Null and empty texts are kept. Duplicate rows count as a single
    document and are also kept.
    """
    passthrough = struct(*[column(name) for name in docs.columns if name != "text"])
    deduped_df = delete_repeated_lines(
        docs.select("doc_id", "text", passthrough.alias("row"))
    )
    text = col("text")
    is_unchanged = col("n_removed_lines") == 0
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length(text)
        )
    return unpack(
        deduped_df.filter(is_unchanged | text.rlike(WORD_PATTERN)), updates
    ).select(*map(column, docs.columns))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per group of exact or near duplicates. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, using rotating weights. Copies keep the original id."""
    return mix_sources(docs, rotating_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``, and flag whether the encoding round-trips.

    Null text is encoded as an empty string. Existing columns with the same names are overwritten.
    """
    encoded_df = bpe.encode_and_verify(docs, bpe.read_vocabulary(spark, VOCABULARY))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("source_mix", mix),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory.

    Extra columns pass through every stage, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
