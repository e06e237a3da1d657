"""Detect licence texts and notices by hashing their canonical form, using only DataFrame functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    array_repeat,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tenorbook.functions.columns import column
from tenorbook.llm.corpus import let, store_and_aggregate, text_or_empty
from tenorbook.llm.known_licences import load_known_licences
from tenorbook.operators.skew import lookup_join

# Broadcast the catalogue if it has at most this many digests (about 100 bytes each).
MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "expressed": "express",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Templates for clauses that contain a project-specific name, with * as the placeholder.
NAMING_CLAUSES = (
    "neither the name * may be used to endorse",
    "the name * may not be used to endorse",
    "software is provided by * as is",
    "in no event shall * be liable",
)
_MAX_NAME_LENGTH = 160

# Comment markers and other decoration before a line's first letter or digit.
_LINE_PREFIX_PATTERN = r"(?m)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE_PATTERN = (
    rf"{_LINE_PREFIX_PATTERN}(?:copyright\W{{0,3}}(?:\(c\)|©|\d{{4}}|[<\[{{]y)|©|\(c\) *(?:\d{{4}}|copyright))[^\n]*"
    r"(?:\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*+$)?"
)
# Only match at the start of the text: a later "copyright" line with no year or symbol may be a wrapped sentence.
_LEADING_COPYRIGHT_PATTERN = (
    rf"\A\W*+copyright [^\n]{{1,{_MAX_NAME_LENGTH}}}(?=\n[^\p{{L}}\n]*+\n)"
)
# Match parenthesised markers anywhere, since line wrapping can move them to the start of a line.
_LIST_MARKER_PATTERN = (
    rf"{_LINE_PREFIX_PATTERN}(?:\d{{1,2}}|[a-z])[.)][ \t]|\((?:\d{{1,2}}|[a-z])\)"
)
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]+"


def _strip_holder_name(text: Column, clause: str) -> Column:
    """Replace the name in each occurrence of ``clause`` with ``*``, regardless of line wrapping or punctuation."""
    prefix, suffix = (r"\W++".join(part.split()) for part in clause.split("*"))
    return regexp_replace(
        text, rf"(?s){prefix}.{{1,{_MAX_NAME_LENGTH}}}?\b{suffix}", clause
    )


def normalise_licence_text(text: Column) -> Column:
    """Normalise text to lowercase letters, digits and newlines, with canonical spelling.

    Copyright lines, holder names and list markers are removed.
    """
    cleaned = lower(text)
    for pattern in (
        _COPYRIGHT_LINE_PATTERN,
        _LEADING_COPYRIGHT_PATTERN,
        _LIST_MARKER_PATTERN,
    ):
        cleaned = regexp_replace(cleaned, pattern, "")
    cleaned = reduce(_strip_holder_name, NAMING_CLAUSES, cleaned)
    normalised = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        cleaned,
    )
    return regexp_replace(normalised, _NON_ALPHANUMERIC_PATTERN, "")


def _hash_canonical_text(canonical: Column) -> Column:
    """Return the SHA-256 digest of canonical text, ignoring line breaks."""
    return sha2(replace(canonical, lit("\n"), lit("")), 256)


def _hash_text_and_parts(canonical: Column) -> Column:
    """Return a struct with the digests of the full text (``whole``) and of its paragraphs and lines (``parts``)."""
    paragraphs = F.filter(
        split(canonical, "\n\n+"),
        lambda part: part.contains("\n") & (part != canonical),
    )
    parts = array_remove(concat(paragraphs, split(canonical, "\n")), "")
    return struct(
        _hash_canonical_text(canonical).alias("whole"),
        transform(parts, _hash_canonical_text).alias("parts"),
    )


def scan_licences(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a catalogue of known licences.

    ``catalogue`` has ``licence`` and ``text`` columns and defaults to ``load_known_licences``. Matching is exact after
    normalisation, so a licence with an extra clause, or a sentence that merely mentions one, does not match. Any text
    of up to 160 characters at the placeholder in one of the ``NAMING_CLAUSES`` is treated as a name.

    Each output row has the id, the text's ``canonical_sha256``, the ``licence`` matching the full text (null if none,
    the first by name if several), and the sorted ``licences`` found anywhere in it. Null and empty texts match
    nothing, ids may be null, and duplicate rows are preserved. Other columns are ignored, as are catalogue rows with
    a null or with no letters or digits. Empty input returns an empty DataFrame.
    """
    catalogue = (
        load_known_licences(documents.sparkSession) if catalogue is None else catalogue
    )
    entries = catalogue.select(
        "licence",
        _hash_canonical_text(normalise_licence_text(col("text"))).alias("digest"),
    ).distinct()
    known_digests, n_digests = store_and_aggregate(entries, count("*"))
    known_digests = known_digests.filter(
        isnotnull("licence") & (col("digest") != _hash_canonical_text(lit("")))
    )

    text = text_or_empty(text_column)
    digests = inline(array(let(normalise_licence_text(text), _hash_text_and_parts)))
    segments = documents.select(
        column(id_column).alias("id"), xxhash64(text).alias("version"), digests
    ).select(
        "id",
        "version",
        "whole",
        posexplode(array_prepend("parts", col("whole"))).alias("part", "digest"),
    )
    if n_digests <= MAX_BROADCAST_DIGESTS:
        joined = segments.join(broadcast(known_digests), "digest", "left")
    else:
        joined = lookup_join(segments, known_digests, ["digest"], "left")
    is_full_text = col("part") == 0
    licence = col("licence")
    document_licences = (
        joined.filter(is_full_text | licence.isNotNull())
        .groupBy("id", "version", "whole")
        .agg(
            sort_array(collect_set(when(is_full_text, licence))).alias("as_whole"),
            sort_array(collect_set(licence)).alias("licences"),
            count_if(is_full_text).alias("whole_rows"),
        )
    )
    n_copies = (col("whole_rows") / greatest(size("as_whole"), lit(1))).cast("int")
    return document_licences.withColumn(
        "copy", explode(array_repeat(lit(0), n_copies))
    ).select(
        col("id").alias(id_column),
        col("whole").alias("canonical_sha256"),
        get("as_whole", 0).alias("licence"),
        "licences",
    )
