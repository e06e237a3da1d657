"""Predefined pipelines built from the corpus operators. Each takes a SparkSession and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Plans that can be expressed in plain SQL have a reference query in ``sql/<name>.sql``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    greatest,
    isnull,
    length,
    lit,
    sha2,
    size,
)

from tenorbook.llm import bpe, quality, warc
from tenorbook.llm.corpus import read_table, store, text_or_empty, words_of
from tenorbook.llm.jaccard import group_near_duplicates
from tenorbook.llm.licences import scan_licences
from tenorbook.llm.lines import delete_repeated_lines
from tenorbook.llm.main_text import extract_main_text
from tenorbook.llm.mixing import plan_mix
from tenorbook.llm.search import quantise, find_top_matches
from tenorbook.llm.substrings import remove_repeated_passages
from tenorbook.operators.ordered import running_sum, with_window_measures
from tenorbook.sources.workspace import new_folder

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference query for the named plan."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def rotating_weights(documents: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, 2, ... to the sources, ordered by name with nulls last."""
    sources_df = store(
        documents.select(isnull("source").alias("is_unnamed"), "source").distinct()
    )
    numbered_df = with_window_measures(
        sources_df, [], ["is_unnamed", "source"], number=running_sum(lit(1))
    )
    return numbered_df.select("source", ((col("number") - 1) % 3 + 1).alias("weight"))


def _sha256(content: Column | str) -> Column:
    return sha2(content, 256)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and report the lines removed from each document."""
    return delete_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document, using rotating weights and a budget equal to the corpus size."""
    documents = read_table(spark, folder, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix_df = plan_mix(documents, rotating_weights(documents))
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def web_archive(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back, and return metadata for each restored record."""
    location = location or new_folder(spark, "web-archive")
    warc.archive_pages(read_table(spark, folder, "pages"), location)
    record = col("record")
    return warc.restore_records(spark, location).select(
        warc.header_field(record, warc.PAGE_ID).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(col("payload")).alias("payload_digest"),
        warc.header_field(record, "WARC-Type").alias("record_type"),
        warc.header_field(record, warc.REFERS_TO_PAGE_ID)
        .cast("long")
        .alias("refers_to"),
        length(record).cast("long").alias("record_bytes"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = bpe.read_vocabulary(spark, VOCABULARY, tokenizer_folder)
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(documents, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the known licences that each document matches or contains."""
    return scan_licences(read_table(spark, folder, "documents"))


def nearest_vectors(
    spark: SparkSession, folder: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top k neighbours by quantised inner product for each embedding whose id is a multiple of ``every``."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", quantise(col("embedding"), 256)
    )
    matches_df = find_top_matches(
        vectors.filter(col("vec_id") % every == 0), vectors, k
    )
    return matches_df.withColumnRenamed("match_id", "vec_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate link count and connected component (its smallest id)."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return group_near_duplicates(documents).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages, returning each document's total and removed word counts and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    remaining_text = concat_ws(" ", words_of(text_or_empty("text")))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_text).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails either base rule, and whether it passes all rules."""
    evaluated_df = quality.apply_rules(
        read_table(spark, folder, "documents"), report=_QUALITY_METRICS
    )
    metrics = {name: col(name) for name in _QUALITY_METRICS}
    base_failed = greatest(
        *[quality.evaluate(rule, metrics) for rule in quality.BASE_RULES.values()]
    )
    return evaluated_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
