"""Deduplicate repeated runs of lines, keeping the first occurrence and using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    col,
    isnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tenorbook.functions.columns import column
from tenorbook.llm.corpus import WORD_PATTERN, pack, store, text_or_empty, unpack
from tenorbook.llm.spans import (
    merge_spans,
    spans_or_empty,
    total_span_length,
    remove_spans,
)
from tenorbook.llm.suffix_array import find_repeated_runs, build_suffix_array
from tenorbook.operators.ordered import running_sum, with_window_measures


def _hash_lines(text: Column) -> Column:
    """Return the original line ``number``, length (``chars``) and 128-bit hash (``value``) of each line with a word."""

    def hash_line(line: Column, line_number: Column) -> Column:
        line_hash = struct(
            xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        )
        line_struct = struct(
            line_number.alias("number"),
            F.length(line).alias("chars"),
            line_hash.alias("value"),
        )
        return when(line.rlike(WORD_PATTERN), line_struct)

    return array_compact(transform(split(text, "\n"), hash_line))


def _build_line_sequences(documents: DataFrame) -> DataFrame:
    """Return each distinct document's hashed ``lines``, with its line offset in the corpus as ``sequence``."""
    hashed = documents.select(
        isnull("id").alias("is_unnamed"), "id", "version", _hash_lines(col("text"))
    )
    distinct = store(hashed.toDF("is_unnamed", "id", "version", "lines").distinct())
    with_offsets = with_window_measures(
        distinct, [], ["is_unnamed", "id", "version"], end=running_sum(size("lines"))
    )
    return store(
        with_offsets.select(
            "id", "version", "lines", (col("end") - size("lines")).alias("sequence")
        )
    )


def _find_repeated_spans(
    sequences: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the ``spans`` of lines to delete, for each document that has any."""
    sequences = sequences.filter(size("lines") > 0)
    symbols = sequences.select(
        "sequence", posexplode("lines.value").alias("index", "value")
    ).select("sequence", (col("sequence") + col("index")).alias("place"), "value")
    runs = find_repeated_runs(build_suffix_array(symbols), min_lines).join(
        sequences, "sequence"
    )
    lines = col("lines")
    length = col("length").cast("int")
    index = (col("place") - col("sequence")).cast("int")
    n_chars = aggregate(
        F.slice(lines, index + 1, length), lit(0), lambda acc, line: acc + line["chars"]
    )
    n_duplicates = col("copies") - 1
    spans = runs.filter(
        (n_duplicates * length >= min_lines) | (n_duplicates * n_chars >= min_chars)
    ).withColumns(
        {
            "start": lines[index]["number"],
            "end": lines[index + length - 1]["number"] + 1,
        }
    )
    return merge_spans(spans, "sequence", "id", "version")


def delete_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Delete every run of lines that also starts earlier in the corpus, unless it is both short and rare.

    A run's duplicates are all deleted if they total at least ``min_lines`` lines or ``min_chars`` characters. So a
    long footer is deduplicated if it repeats at all, as is, by default, any line that occurs four times, however
    short. A second "Yes." is kept unless it is part of a longer repeat. Occurrences are ordered by document id, then
    by position in the document. Lines are split on line feeds and compared exactly. Lines without a word neither
    count towards a run nor break it, and are deleted only inside one. Runs are found using a suffix array of line
    hashes, so the texts themselves are shuffled only once.

    Every row is returned with its deduplicated text, ``removed_lines`` (maximal spans of line numbers) and
    ``n_removed_lines``. These overwrite columns of the same names; other columns pass through. Null and empty texts
    are unchanged. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id
    and text count as one document and get the same result. Empty input returns an empty DataFrame.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    text = text_or_empty(text_column)
    packed = pack(documents, id=column(id_column), version=xxhash64(text), text=text)
    join_key = struct("id", "version").alias("document")
    spans = _find_repeated_spans(
        _build_line_sequences(packed), min_lines, min_chars
    ).select(join_key, "spans")
    original_text = col("row")[text_column]
    removed_spans = col("spans")
    deduplicated_text = array_join(
        remove_spans(split(original_text, "\n"), removed_spans), "\n"
    )
    results = {
        text_column: when(removed_spans.isNull(), original_text).otherwise(
            deduplicated_text
        ),
        "removed_lines": spans_or_empty(removed_spans),
        "n_removed_lines": total_span_length(spans_or_empty(removed_spans)),
    }
    # The spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    return unpack(
        packed.select("row", join_key).join(
            store(spans).hint("shuffle_hash"), "document", "left"
        ),
        results,
    )
