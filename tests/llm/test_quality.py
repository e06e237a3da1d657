from pyspark.sql.functions import raise_error, when

from tenorbook.llm.quality import (
    RULES,
    RuleProfile,
    apply_rules,
    filter_passing_documents,
    order_rules,
    profile_rules,
)
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import (
    PYTHON_STEP,
    assert_passed_through,
    assert_plan_matches_sql,
    documents,
    random_text,
    random_clean_text,
    with_clashing_columns,
    split_words,
)

GOOD_TEXT = random_clean_text(0, 60)

# Synthetic low-quality texts, each violating exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": random_clean_text(1, 9),
    "repeated_passages": f"{GOOD_TEXT} {GOOD_TEXT}",
    "symbols": GOOD_TEXT.replace(" ", " | "),
    "odd_word_length": " ".join(word * 6 for word in split_words(GOOD_TEXT)),
    "repeated_lines": "\n".join([GOOD_TEXT, "ab", "cd", "ab", "ab", "cd", "cd"]),
    "shouting": GOOD_TEXT.upper(),
    "few_letters": random_text(0, 60),
    "echoed_words": " ".join(
        f"{word} {word} {word}" for word in split_words(GOOD_TEXT)
    ),
}


def test_profile_counts_rejections_per_rule_and_times_every_metric(spark):
    profile = profile_rules(
        documents(spark, enumerate([GOOD_TEXT, *LOW_QUALITY_TEXTS.values()])),
        RULES,
        sample_rows=100,
    )
    assert profile.verdicts == {
        frozenset(): 1,
        **{frozenset([name]): 1 for name in RULES},
    }
    assert len(profile.nanoseconds) == 11 and min(profile.nanoseconds.values()) > 0


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    rules = {
        name: RULES[name]
        for name in ("repeated_passages", "repeated_lines", "symbols", "too_short")
    }
    costs = {
        "words": 50,
        "n_words": 1,
        "n_repeat_words": 900,
        "n_symbols": 20,
        "lines": 9,
        "n_lines": 1,
    }
    rejections = {
        ("symbols", "repeated_lines"): 4,
        ("symbols",): 60,
        ("repeated_passages",): 70,
        ("too_short",): 1,
    }
    profile = RuleProfile(
        {**costs, "n_dup_lines": 1},
        {frozenset(names): count for names, count in rejections.items()},
    )
    assert order_rules(rules, profile) == [
        "symbols",
        "too_short",
        "repeated_passages",
        "repeated_lines",
    ]
    assert (
        order_rules(rules, profile, paid_for=["n_repeat_words"])[0]
        == "repeated_passages"
    )


def test_rules_short_circuit_after_first_rejection(spark):
    rules = {
        "too_short": RULES["too_short"],
        "explosive": lambda n_words: when(
            n_words < 10, raise_error("reached").cast("boolean")
        ),
    }
    result = apply_rules(
        documents(spark, [(1, "short"), (2, GOOD_TEXT)]), rules, sample_rows=0
    )
    assert rows(result, "doc_id", "rejected_by", "kept") == [
        (1, "too_short", False),
        (2, None, True),
    ]


def test_handles_edge_case_rows(spark):
    five_gram = random_clean_text(1, 5)
    records = [
        (1, None),
        (2, ""),
        (None, random_clean_text(2, 10)),
        (3, f"{five_gram} {random_clean_text(3, 40)}\n{five_gram}"),
        (3, f"{five_gram} {random_clean_text(3, 40)}\n{five_gram}"),
        (4, f"{five_gram} {random_clean_text(3, 39)} {five_gram}"),
        (5, "😀 <\n \n\n \n😀 <\n😀 <\x0b😀"),
        (6, random_clean_text(4, 100_000)),
    ]
    input_df = with_clashing_columns(
        documents(spark, records), "kept", "words", "verdict", "n_words"
    )
    metrics = ["n_words", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result = apply_rules(input_df, report=metrics)
    expected = [
        (1, 0, 0, 0, 0, False),
        (2, 0, 0, 0, 0, False),
        (None, 10, 0, 0, 0, True),
        (3, 50, 0, 0, 10, True),
        (3, 50, 0, 0, 10, True),
        (4, 49, 0, 0, 10, False),
        (5, 7, 3, 1, 7, False),
        (6, 100_000, 0, 0, 0, True),
    ]
    assert_same_rows(rows(result, "doc_id", *metrics, "kept"), expected)
    passing_df = filter_passing_documents(input_df)
    assert passing_df.columns == input_df.columns and passing_df.count() == 4
    assert_passed_through(passing_df, "kept", "words", "verdict", "n_words")


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(documents(spark, [])).collect() == []


def test_plan_matches_sql_without_python_udfs_or_shuffle(
    spark, sample_book, physical_plans
):
    plan = physical_plans(
        assert_plan_matches_sql(spark, sample_book, "quality_verdicts")
    )
    assert not PYTHON_STEP.search(plan) and "Exchange" not in plan
