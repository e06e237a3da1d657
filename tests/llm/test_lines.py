import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tenorbook.llm import plans
from tenorbook.llm.corpus import read_table
from tenorbook.llm.lines import delete_repeated_lines
from tenorbook.llm.suffix_array import (
    compute_lcp,
    find_repeated_runs,
    build_suffix_array,
)
from tests.helpers import assert_same_rows, rows, table
from tests.llm.corpora import (
    PYTHON_STEP,
    assert_passed_through,
    documents,
    random_text,
    with_clashing_columns,
    split_words,
)

FOOTER = "Printed on recycled electrons."


def count_runs(sequences):
    return Counter(
        tuple(seq[start:end])
        for seq in sequences
        for end in range(len(seq) + 1)
        for start in range(end)
    )


def brute_force_deduplicate_lines(records, min_lines=3, min_chars=20):
    """Return each document's non-blank lines with duplicate runs of lines removed.

    A run's later copies are removed if they total at least `min_lines` lines or `min_chars` characters.
    Document IDs must be unique.
    """
    run_counts = count_runs(
        [line for line in text.split("\n") if split_words(line)] for _, text in records
    )
    seen, result = set(), []
    for doc_id, text in sorted(records):
        lines = text.split("\n")
        line_numbers = [
            line_no for line_no, line in enumerate(lines) if split_words(line)
        ]
        deleted = set()
        for start in range(len(line_numbers)):
            for end in range(start, len(line_numbers)):
                run = tuple(lines[line_no] for line_no in line_numbers[start : end + 1])
                duplicate_lines = run * (run_counts[run] - 1)
                if run in seen and (
                    len(duplicate_lines) >= min_lines
                    or sum(map(len, duplicate_lines)) >= min_chars
                ):
                    deleted.update(line_numbers[start : end + 1])
                seen.add(run)
        result.append(
            (
                doc_id,
                [lines[line_no] for line_no in line_numbers if line_no not in deleted],
            )
        )
    return result


def non_blank_lines(df):
    records = rows(df, "doc_id", "text")
    return [
        (doc_id, [line for line in text.split("\n") if split_words(line)])
        for doc_id, text in records
    ]


def test_suffix_array_and_lcp_match_naive_sort(spark, as_if_large):
    rng = random.Random(1)
    base = [rng.choice("abc") for _ in range(14)]
    sequences = [
        base,
        base,
        base[:11] + ["a", "a"],
        base[3:] + ["c"],
        list("aaaaaaa"),
        list("abababab"),
        ["b"],
    ]
    records, suffix_at = [], {}
    for sequence in sequences:
        start = len(records)
        records += [
            (start, start + index, value) for index, value in enumerate(sequence)
        ]
        suffix_at.update(
            {
                start + index: [base.index(v) for v in sequence[index:]]
                for index in range(len(sequence))
            }
        )

    suffixes_df = build_suffix_array(
        table(spark, "sequence long, place long, value string", records)
    )
    sorted_positions = [
        row.place for row in suffixes_df.orderBy("symbol", "rank", "place").collect()
    ]
    assert sorted_positions == sorted(
        suffix_at, key=lambda position: (suffix_at[position], position)
    )
    lcp_rows = compute_lcp(suffixes_df).orderBy("symbol", "rank").collect()
    suffixes = [[]] + [suffix_at[row.place] for row in lcp_rows]
    assert [row.lcp for row in lcp_rows] == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 9), (6, 1000)])
def test_line_dedup_matches_brute_force_on_random_input(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    choices = ["a", "b", "ccccc", "a long line", " "]
    records = [
        (n, "\n".join(rng.choices(choices, [6, 6, 2, 1, 1], k=rng.randrange(25))))
        for n in range(25)
    ]
    result = delete_repeated_lines(documents(spark, records), min_lines, min_chars)
    assert_same_rows(
        non_blank_lines(result),
        brute_force_deduplicate_lines(records, min_lines, min_chars),
    )


@pytest.mark.parametrize("depths", [3, 6])
def test_finds_all_repeated_runs_with_occurrence_counts(spark, depths):
    rng = random.Random(depths)
    sequences = [
        rng.choices("abcd", [6, 6, 2, 1], k=rng.randrange(25)) for _ in range(25)
    ]
    records, suffix_at, run_counts, first_seen = [], [], count_runs(sequences), {}
    for sequence in sequences:
        records += [
            (len(records), len(records) + index, value)
            for index, value in enumerate(sequence)
        ]
        suffix_at += [tuple(sequence[index:]) for index in range(len(sequence))]

    suffixes_df = build_suffix_array(
        table(spark, "sequence long, place long, value string", records)
    )
    repeated_runs = rows(
        find_repeated_runs(suffixes_df, depths), "place", "length", "copies"
    )
    for position, suffix in enumerate(suffix_at):
        runs = [suffix[:length] for length in range(1, len(suffix) + 1)]
        expected = {
            (len(run), run_counts[run])
            for run in runs
            if first_seen.setdefault(run, position) < position
        }
        actual = {
            (length, count)
            for start, length, count in repeated_runs
            if start == position
        }
        assert all(2 <= count <= dict(expected)[length] for length, count in actual)
        for length, count in expected:
            assert any(
                run_len >= depths or (run_len >= length and run_count == count)
                for run_len, run_count in actual
            )


def test_frequent_short_footer_is_kept_only_once(spark, as_if_large):
    footers = ["Advertisement", "Up\n\nHome", "*"]
    records = [(n, f"{random_text(n, 9)}\n{footers[n % 3]}") for n in range(60)]
    records += [(n, f"Yes.\n{random_text(n, 9)}") for n in range(60, 63)]
    expected = [(n, random_text(n, 9) if 3 <= n < 60 else text) for n, text in records]
    assert_same_rows(
        rows(delete_repeated_lines(documents(spark, records)), "doc_id", "text"),
        expected,
    )


def test_short_header_duplicates_are_counted_regardless_of_following_lines(spark):
    records = list(enumerate(["Menu\na", "Menu\na", "Menu\nb", "Menu\nb"]))
    expected = list(enumerate(["Menu\na", "a", "b", "b"]))
    assert_same_rows(
        rows(delete_repeated_lines(documents(spark, records)), "doc_id", "text"),
        expected,
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 30_000).replace(" ", "\n")
    records = [
        (5, f"own\n{FOOTER}\nYes.\nend"),
        (5, f"own\n{FOOTER}\nYes.\nend"),
        (2, f"Yes.\n{FOOTER}\nx\n\ny\nz"),
        (None, f"{FOOTER}\nlast"),
        (7, "top\nx\n\n\ny\nz\n\nbottom"),
        (8, None),
        (9, ""),
        (10, f"{long_text}\n{FOOTER}"),
    ]
    input_df = with_clashing_columns(
        documents(spark, records), "spans", "id", "n_removed_lines"
    )
    result = delete_repeated_lines(input_df)
    expected = [
        (5, "own\nYes.\nend", 1),
        (5, "own\nYes.\nend", 1),
        (2, records[2][1], 0),
        (None, "last", 1),
        (7, "top\n\nbottom", 5),
        (8, None, 0),
        (9, "", 0),
        (10, long_text, 1),
    ]
    assert_same_rows(rows(result, "doc_id", "text", "n_removed_lines"), expected)
    assert rows(result.filter(col("doc_id") == 7), "removed_lines") == [
        ([{"start": 1, "end": 6}],)
    ]
    assert_passed_through(result, "spans", "id")


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_lines(documents(spark, [])).collect() == []


def test_plan_matches_brute_force_without_python_udfs(spark, data_root, physical_plans):
    data_dir = str(data_root / "sf0.001")
    records = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    result = plans.line_dedup(spark, data_dir)
    assert_same_rows(non_blank_lines(result), brute_force_deduplicate_lines(records))
    assert not PYTHON_STEP.search(physical_plans(result))
