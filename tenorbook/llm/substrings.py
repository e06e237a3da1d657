"""Exact substring deduplication: remove long repeated passages using per-shard suffix automata.

Matching every document against every shard would be quadratic, so text is routed first. Half-window n-gram counts
identify the candidate passages of each document and assign every window a *home* shard based only on its words.
All copies of a window are therefore matched against the same automaton. The counts are used only for routing: the
automata compare the actual words, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from tenorbook.llm.automaton import SuffixAutomaton
from tenorbook.llm.corpus import (
    WORD_PATTERN,
    store,
    store_and_aggregate,
    unpack,
    word_count,
)
from tenorbook.llm.shards import (
    SHARD_BYTES,
    NgramCounts,
    ShardedCorpus,
    TokenisedTexts,
    shard_documents,
    map_with_ngram_counts,
    find_run_boundaries,
)
from tenorbook.llm.spans import (
    merge_spans,
    spans_or_empty,
    total_span_length,
    remove_spans,
)
from tenorbook.operators.skew import explode_salts, lookup_join

BROADCAST_BYTES = 64 * 2**20

# Windows whose half-windows all occur more often than this are routed by hash, to avoid skew in the first shards.
_HIGH_FREQUENCY_THRESHOLD = 1_000
_NO_HOME_SHARD = np.iinfo(np.int64).max


def _sliding_maximum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.maximum(values[:-step], values[step:])
        covered += step
    return values


def _route_passages(shards: ShardedCorpus, window: int) -> DataFrame:
    """Return each maximal ``passage`` of candidate windows sharing a ``home``, with its ``row_no`` and ``start``.

    A window's home is the last shard in which one of its half-windows first appears. Each shard therefore receives
    about as much distinct text as it contains, and a duplicated passage is routed without being split.
    """
    half_window = (window + 1) // 2
    n_shards = shards.count

    def hash_half_windows(texts: pa.Array) -> np.ndarray:
        tokens = TokenisedTexts(texts)
        return tokens.ngram_hashes(half_window)[tokens.remaining() >= half_window]

    def route_shard(shard: pa.Table, ngram_counts: NgramCounts) -> pa.Table:
        tokens = TokenisedTexts(shard["text"].combine_chunks())
        hashes = tokens.ngram_hashes(half_window)
        counts, first_shards = ngram_counts.look_up(hashes)
        home_shards = np.where(
            counts > _HIGH_FREQUENCY_THRESHOLD,
            ~(hashes >> 1).astype(np.int64),
            first_shards,
        )
        home_shards[(counts == 1) | (tokens.remaining() < half_window)] = _NO_HOME_SHARD
        home_shards = _sliding_maximum(home_shards, window - half_window + 1)
        home_shards[tokens.remaining()[: len(home_shards)] < window] = _NO_HOME_SHARD
        bounds = np.union1d(
            find_run_boundaries(home_shards), tokens.bounds.clip(max=len(home_shards))
        )
        is_routed = home_shards[bounds[:-1]] != _NO_HOME_SHARD
        starts = bounds[:-1][is_routed]
        lengths = np.diff(bounds)[is_routed] + window - 1
        offsets = np.r_[0, np.cumsum(lengths)]
        words = tokens.spellings.take(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        )
        doc_indices = np.searchsorted(tokens.bounds, starts, side="right") - 1
        return pa.table(
            {
                "home": np.where(
                    home_shards[starts] < 0,
                    ~(~home_shards[starts] % n_shards),
                    home_shards[starts],
                ),
                "row_no": shard["row_no"].take(doc_indices),
                "start": (starts - tokens.bounds[doc_indices]).astype(np.int32),
                "passage": pc.binary_join(
                    pa.ListArray.from_arrays(offsets.astype(np.int32), words), b" "
                ),
            }
        )

    return store(
        map_with_ngram_counts(
            shards,
            hash_half_windows,
            route_shard,
            "home long, row_no long, start int, passage binary",
        )
    )


def _build_automata(passages: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Build an ``automaton`` of repeated windows per ``home``, with the number of salt buckets needed (``lanes``)."""

    def build_automaton(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen = SuffixAutomaton(window)
        repeated = SuffixAutomaton(window)
        interned_words = {}
        routed_bytes = 0
        for batch in batches:
            for passage, count in zip(
                batch["passage"].to_pylist(), batch["count"].to_pylist()
            ):
                words = [
                    interned_words.setdefault(word, word)
                    for word in passage.split(b" ")
                ]
                for start, end in [(0, len(words))] if count > 1 else seen.learn(words):
                    repeated.learn(words[start:end])
                routed_bytes += count * len(passage)
        n_buckets = pa.array([routed_bytes // bucket_bytes + 1], pa.int32())
        yield pa.record_batch(
            {
                "home": [key[0].as_py()],
                "automaton": [repeated.pack()],
                "lanes": n_buckets,
            }
        )

    passage_counts = passages.groupBy("home", "passage").count()
    return passage_counts.groupBy("home").applyInArrow(
        build_automaton, "home long, automaton binary, lanes int"
    )


def _find_repeated_spans(
    shards: ShardedCorpus, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return the word spans (``row_no``, ``start``, ``end``) covered by repeated windows.

    Each home shard's passages are salted into as many buckets (``lanes``) as needed, so even a passage found in a
    third of all documents is spread across tasks. The automata are broadcast if their measured size fits within
    ``broadcast_bytes``; otherwise each is replicated to its own salt buckets.
    """

    def match_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"row_no": pa.int64(), "start": pa.int32(), "end": pa.int32()}
        )
        for batch in batches:
            for serialised, bucket in zip(batch["automaton"], batch["passages"]):
                automaton = SuffixAutomaton(window, serialised.as_py())
                row_nos, offsets, texts = (
                    field.to_pylist() for field in bucket.values.flatten()
                )
                matches = {
                    passage: automaton.matches(passage.split(b" "))
                    for passage in set(texts)
                }
                spans = [
                    {"row_no": row_no, "start": offset + start, "end": offset + end}
                    for row_no, offset, passage in zip(row_nos, offsets, texts)
                    for start, end in matches[passage]
                ]
                yield pa.RecordBatch.from_pylist(spans, schema)

    passages = _route_passages(shards, window)
    automata, automata_bytes = store_and_aggregate(
        _build_automata(passages, window, shards.shard_bytes),
        F.sum(length("automaton")),
    )
    salted_passages = (
        lookup_join(
            passages,
            store(automata.select("home", "lanes")),
            ["home"],
            spread_by=["row_no", "start"],
        )
        .groupBy("home", pmod(F.hash("row_no", "start"), "lanes").alias("lane"))
        .agg(collect_list(struct("row_no", "start", "passage")).alias("passages"))
    )
    if automata_bytes <= broadcast_bytes:
        joined = salted_passages.join(broadcast(automata), "home")
    else:
        joined = salted_passages.join(
            automata.withColumn("lane", explode_salts(col("lanes"))), ["home", "lane"]
        )
    return joined.select("automaton", "passages").mapInArrow(
        match_passages, "row_no long, start int, end int"
    )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position, even in the same document.

    All occurrences are removed, including the first. Words are compared exactly, ignoring the whitespace between
    them, and duplicates are detected on the input text only. Whitespace following a removed word is also removed.

    Every row is returned with its deduplicated text, ``n_words`` (before removal), ``removed_words`` (maximal spans
    of word indices) and ``n_removed``. These overwrite columns of the same names; other columns, including ids,
    pass through and may be null. Null and empty texts have no words and are unchanged. Duplicate rows count as
    repeats of each other. Empty input gives empty output. ``shard_bytes`` and ``broadcast_bytes`` affect only
    performance, never the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    shards = shard_documents(documents, text_column, shard_bytes)
    spans = store(
        merge_spans(_find_repeated_spans(shards, window, broadcast_bytes), "row_no")
    )
    text = col("row")[text_column].cast("string")
    row_spans = col("spans")
    remaining_words = remove_spans(
        regexp_extract_all(text, lit(rf"{WORD_PATTERN}\s*"), 0), row_spans
    )
    output_columns = {
        text_column: when(row_spans.isNull(), text).otherwise(
            concat_ws("", regexp_extract(text, r"^\s*", 0), remaining_words)
        ),
        "n_words": word_count(coalesce(text, lit(""))),
        "removed_words": spans_or_empty(row_spans),
        "n_removed": total_span_length(spans_or_empty(row_spans)),
    }
    # The spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    return unpack(
        shards.rows.join(spans.hint("shuffle_hash"), "row_no", "left"), output_columns
    )
