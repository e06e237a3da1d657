"""Filter out low-quality documents with a short-circuiting rule cascade, using only DataFrame functions.

A *metric* is a function of the ``text`` or of other metrics, and a *rule* is a predicate over metrics that is
true when a document should be rejected. Both declare their dependencies through their parameter names. Metrics are
computed lazily, when the cascade reaches a rule that needs them, and at most once.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    inline,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tenorbook.llm.corpus import (
    WORD_PATTERN,
    let,
    pack,
    text_or_empty,
    unpack,
    words_of,
)

Formula = Callable[..., Column]
ComputedMetrics = Mapping[str, Column]

REPEAT_WINDOW = 5


def _array_size(array: Column) -> Column:
    return size(array).cast("long")


def _matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting the n-grams makes duplicates adjacent."""
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered(duplicate_starts: Column) -> Column:
        deltas = transform(
            duplicate_starts,
            lambda start, index: start - get(duplicate_starts, index - 1),
        )
        return aggregate(
            deltas, lit(0), lambda acc, delta: acc + least(delta, lit(REPEAT_WINDOW))
        )

    def count_repeated(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        all_unique = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_unique, 0).otherwise(
            let(let(sort_array(entries), find_duplicate_starts), count_covered)
        )

    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return (
        when(size(words) > REPEAT_WINDOW, let(ngrams, count_repeated))
        .otherwise(0)
        .cast("long")
    )


METRICS: Mapping[str, Formula] = {
    "words": words_of,
    "lines": lambda text: F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    ),
    "n_words": lambda words: _array_size(words),
    "n_lines": lambda lines: _array_size(lines),
    "word_chars": lambda words: length(concat_ws("", words)).cast("long"),
    "n_symbols": lambda text: _matches(text, "[#*$%&|<>]"),
    "n_capitals": lambda text: _matches(text, r"\p{Lu}"),
    "n_non_letters": lambda text: _matches(text, r"[^\p{L}\p{M}\s]"),
    "n_dup_lines": lambda lines: _array_size(lines)
    - _array_size(array_distinct(lines)),
    "n_repeat_words": _count_repeated_ngram_words,
    "n_echoes": lambda words: _array_size(
        F.filter(words, lambda word, index: word == get(words, index - 1))
    ),
}

BASE_RULES: Mapping[str, Formula] = {
    "too_short": lambda n_words: n_words < 10,
    "repeated_passages": lambda n_repeat_words, n_words: 100 * n_repeat_words
    > 20 * n_words,
}

RULES: Mapping[str, Formula] = {
    **BASE_RULES,
    "symbols": lambda n_symbols, n_words: 100 * n_symbols > 20 * n_words,
    "odd_word_length": lambda word_chars, n_words: ~word_chars.between(
        2 * n_words, 15 * n_words
    ),
    "repeated_lines": lambda n_dup_lines, n_lines: 2 * n_dup_lines > n_lines,
    "shouting": lambda n_capitals, word_chars: 2 * n_capitals > word_chars,
    "few_letters": lambda n_non_letters, word_chars: 100 * n_non_letters
    > 60 * word_chars,
    "echoed_words": lambda n_echoes, n_words: 100 * n_echoes > 40 * n_words,
}


def _get_dependencies(formula: Formula) -> list[str]:
    return list(inspect.signature(formula).parameters)


def evaluate(formula: Formula, computed: ComputedMetrics) -> Column:
    """Build the expression for a rule or metric, looking up its dependencies in ``computed``."""
    return formula(**{name: computed[name] for name in _get_dependencies(formula)})


def _resolve_missing_metrics(
    names: Iterable[str], computed: Iterable[str]
) -> list[str]:
    """Return the named metrics and their dependencies in topological order, excluding those already computed."""
    computed, order = set(computed), []
    for name in names:
        if name not in computed:
            order += [
                *_resolve_missing_metrics(_get_dependencies(METRICS[name]), computed),
                name,
            ]
            computed.update(order)
    return order


def _bind_metrics(
    names: Iterable[str],
    computed: ComputedMetrics,
    body: Callable[[ComputedMetrics], Column],
) -> Column:
    """Bind any of the named metrics that are missing, then call ``body`` with all computed metrics."""
    missing = _resolve_missing_metrics(names, computed)
    if not missing:
        return body(computed)
    name = missing[0]
    return let(
        evaluate(METRICS[name], computed),
        lambda value: _bind_metrics(missing, {**computed, name: value}, body),
    )


def _first_failed_rule(
    rules: Sequence[tuple[str, Formula]], computed: ComputedMetrics
) -> Column:
    """Return the name of the first rule that rejects the document, or null. Later rules are not evaluated."""
    if not rules:
        return lit(None).cast("string")
    (name, rule), *rest = rules
    return _bind_metrics(
        _get_dependencies(rule),
        computed,
        lambda metrics: when(evaluate(rule, metrics), name).otherwise(
            _first_failed_rule(rest, metrics)
        ),
    )


@dataclass(frozen=True)
class RuleProfile:
    """Metric timings and rule outcomes measured on a sample of documents."""

    nanoseconds: Mapping[str, int]
    """Total time spent computing each metric over the sample."""
    verdicts: Mapping[frozenset[str], int]
    """Sampled document counts, keyed by the exact set of rules that rejected them."""


def profile_rules(
    texts_df: DataFrame, rules: Mapping[str, Formula], sample_rows: int
) -> RuleProfile:
    """Apply every rule to the ``text`` of about ``sample_rows`` rows, timing each metric on the executors."""
    metric_names = _resolve_missing_metrics(
        (name for rule in rules.values() for name in _get_dependencies(rule)), ["text"]
    )
    clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
    sample_df = texts_df.sample(
        min(1.0, sample_rows / max(texts_df.count(), 1)), seed=0
    ).select("text")
    computed = {name: col(name) for name in ("text", *metric_names)}
    for name in metric_names:
        timed = struct(
            clock.alias("began"),
            evaluate(METRICS[name], computed).alias(name),
            clock.alias("ended"),
        )
        sample_df = sample_df.select("*", inline(F.array(timed)))
        sample_df = sample_df.withColumn(
            f"{name}_time", col("ended") - col("began")
        ).drop("began", "ended")
    failed_rules = F.array(
        *[when(evaluate(rule, computed), name) for name, rule in rules.items()]
    ).cast("array<string>")
    outcomes = (
        sample_df.groupBy(array_compact(failed_rules).alias("rejecting"))
        .agg(
            F.count("*").alias("documents"),
            *[F.sum(f"{name}_time").alias(name) for name in metric_names],
        )
        .collect()
    )
    return RuleProfile(
        {name: sum(outcome[name] for outcome in outcomes) for name in metric_names},
        {frozenset(outcome.rejecting): outcome.documents for outcome in outcomes},
    )


def order_rules(
    rules: Mapping[str, Formula], profile: RuleProfile, paid_for: Iterable[str] = ()
) -> list[str]:
    """Return the rule names, greedily ordered by descending rejections per unit cost.

    Rules overlap, so each is scored only on documents that pass the preceding rules. Its cost excludes metrics
    already computed for those rules or for ``paid_for``. Among rules that reject nothing, the cheapest comes first.
    """
    computed = {"text", *_resolve_missing_metrics(paid_for, ["text"])}
    remaining_counts, pending_rules, order = dict(profile.verdicts), list(rules), []

    def score_rule(name: str) -> tuple[float, int]:
        cost = 1 + sum(
            profile.nanoseconds[metric]
            for metric in _resolve_missing_metrics(
                _get_dependencies(rules[name]), computed
            )
        )
        return (
            sum(
                count
                for failed_rules, count in remaining_counts.items()
                if name in failed_rules
            )
            / cost,
            -cost,
        )

    while pending_rules:
        best_rule = max(pending_rules, key=score_rule)
        pending_rules.remove(best_rule)
        order.append(best_rule)
        computed.update(
            _resolve_missing_metrics(_get_dependencies(rules[best_rule]), computed)
        )
        remaining_counts = {
            failed_rules: count
            for failed_rules, count in remaining_counts.items()
            if best_rule not in failed_rules
        }
    return order


def apply_rules(
    documents: DataFrame,
    rules: Mapping[str, Formula] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1_000,
    text_column: str = "text",
) -> DataFrame:
    """Evaluate the rules on every document, starting with those that reject the most per unit cost on a sample.

    The sample affects only the rule order. A document is ``kept`` if no rule rejects it; otherwise ``rejected_by``
    names the first failed rule, which can vary between runs if the document fails several. Metrics listed in
    ``report`` are computed for all documents and included in the output.

    Every row is returned. Result columns overwrite columns of the same names; other columns pass through, including
    nulls. Null text is treated as empty, which the default rules reject as too short. A document exactly at a
    threshold passes, long texts are never truncated, and duplicate rows get the same result. Empty input produces
    an empty result.
    """
    packed_df = pack(documents, text=text_or_empty(text_column))
    cascade = [
        (name, rules[name])
        for name in order_rules(
            rules, profile_rules(packed_df, rules, sample_rows), report
        )
    ]

    def build_verdict(computed: ComputedMetrics) -> Column:
        metric_cols = [computed[name].alias(name) for name in report]
        return struct(
            *metric_cols, _first_failed_rule(cascade, computed).alias("rejected_by")
        )

    evaluated_df = packed_df.select(
        "row",
        _bind_metrics(report, {"text": col("text")}, build_verdict).alias("verdict"),
    )
    output_cols = {name: col("verdict")[name] for name in (*report, "rejected_by")}
    return unpack(
        evaluated_df, {**output_cols, "kept": output_cols["rejected_by"].isNull()}
    )


def filter_passing_documents(
    documents: DataFrame,
    rules: Mapping[str, Formula] = RULES,
    sample_rows: int = 1_000,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``apply_rules``, with only the input columns."""
    packed_df = pack(documents, text=text_or_empty(text_column))
    return unpack(apply_rules(packed_df, rules, sample_rows=sample_rows).filter("kept"))
