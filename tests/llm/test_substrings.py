from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorbook.llm.automaton import SuffixAutomaton
from tenorbook.llm.substrings import remove_repeated_passages
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import (
    assert_passed_through,
    assert_plan_matches_sql,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
    split_words,
)


def sliding_windows(tokens, window):
    return [
        tuple(tokens[start : start + window])
        for start in range(len(tokens) - window + 1)
    ]


def brute_force_deduplicate(records, window):
    counts = Counter(
        ngram
        for _, text in records
        for ngram in sliding_windows(split_words(text), window)
    )
    result = []
    for doc_id, text in records:
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(split_words(text), window))
            if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed
        ]
        result.append((doc_id, len(split_words(text)), len(removed), remaining_words))
    return result


def outcome(df):
    return [
        (*fields, split_words(text))
        for *fields, text in rows(df, "doc_id", "n_words", "n_removed", "text")
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=4, max_size=25),
        max_size=6,
    ),
    st.integers(1, 4),
)
def test_automaton_matches_exactly_the_previously_seen_windows(passages, window):
    automaton, seen = SuffixAutomaton(window), set()
    for passage in passages:
        expected_starts = []
        for start, ngram in enumerate(sliding_windows(passage, window)):
            expected_starts += [start] * (ngram in seen)
            seen.add(ngram)
        assert [
            i
            for start, end in automaton.learn(passage)
            for i in range(start, end - window + 1)
        ] == expected_starts
        assert SuffixAutomaton(window, automaton.pack()).matches(passage) == [
            (0, len(passage))
        ]


@pytest.mark.parametrize(
    ("window", "vocabulary", "broadcast_bytes"),
    [(1, 3000, 10**6), (6, 4, 0), (11, 2, 10**6)],
)
def test_sharded_dedup_matches_brute_force_on_random_input(
    spark, as_if_large, window, vocabulary, broadcast_bytes
):
    records = [(seed, random_text(seed, seed % 70, vocabulary)) for seed in range(60)]
    result = remove_repeated_passages(
        documents(spark, records), window, 800, broadcast_bytes
    )
    assert_same_rows(outcome(result), brute_force_deduplicate(records, window))


def test_handles_frequent_passage_and_many_near_duplicates(spark):
    passage = random_text("passage", 60)
    records = [
        (seed, f"{random_text(seed, 8, 5)} {passage} {random_text(-seed, 8, 5)}")
        for seed in range(1_200)
    ]
    records += [
        (seed, replace_random_words(random_text("original", 300), seed, 3))
        for seed in range(2_000, 2_040)
    ]
    result = remove_repeated_passages(documents(spark, records), shard_bytes=100_000)
    assert_same_rows(outcome(result), brute_force_deduplicate(records, 35))


def test_handles_edge_case_rows(spark):
    at_threshold = random_text(1, 35)
    below_threshold = random_text(2, 34)
    duplicate_text = random_text(3, 40)
    records = [
        (1, f"  kept\tstart\n{at_threshold}\nkept\n\nend "),
        (None, at_threshold.replace(" ", "\r\n")),
        (2, f"{below_threshold} left"),
        (3, f"{below_threshold} right"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, "again " * 36),
        (6, "once " * 35),
        (7, None),
        (8, ""),
        (9, f"{random_text(4, 100_000)} {at_threshold}"),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, records), "spans", "shard", "n_words")
    )
    assert_same_rows(outcome(result), brute_force_deduplicate(records, 35))
    texts = dict(rows(result, "doc_id", "text"))
    assert [texts[doc_id] for doc_id in (1, 4, 7, 8)] == [
        "  kept\tstart\nkept\n\nend ",
        "",
        None,
        "",
    ]
    assert_passed_through(result, "spans", "shard")


@pytest.mark.parametrize("records", [[], [(1, None), (2, "few words")]])
def test_input_without_a_full_window_is_unchanged(spark, records):
    assert_same_rows(
        rows(remove_repeated_passages(documents(spark, records)), "doc_id", "text"),
        records,
    )


def test_plan_matches_sql(spark, sample_book):
    assert_plan_matches_sql(spark, sample_book, "substring_dedup")
