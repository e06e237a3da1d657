"""Test fuzzy name matching against a brute-force pairwise comparison. All names are synthetic."""

import random
import re
from itertools import combinations
from unittest import mock

import pytest

from tenorbook.operators import names as similarity
from tenorbook.operators.names import similar_customer_names
from tests.helpers import assert_same_rows, rows, count_shuffled_rows, table


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    same_length = len(shorter) == len(longer)
    return any(
        longer[:i] + longer[i + 1 :] == shorter[:i] + shorter[i + same_length :]
        for i in range(len(longer))
    )


def brute_force_similar_names(accounts) -> list[tuple]:
    normalised = {
        (owner, re.sub(r"\s+", " ", name.lower()).strip())
        for owner, name in accounts
        if owner and name
    }
    names = [(owner, name) for owner, name in normalised if len(name) >= 8]
    similar = {}
    for owner, name in names:
        for other, other_name in names:
            if owner != other and is_one_edit_apart(name, other_name):
                similar.setdefault(owner, set()).add((int(name != other_name), other))
    return [
        (owner, len({other for _, other in matches}), *reversed(min(matches)))
        for owner, matches in similar.items()
    ]


def assert_matches_brute_force(spark, accounts, **options) -> None:
    result = similar_customer_names(
        table(spark, "customer_id string, customer_name string", accounts), **options
    )
    assert_same_rows(rows(result), brute_force_similar_names(accounts))


@pytest.mark.parametrize(
    ("customers", "large_circle"), [(25, 100), (250, 100), (100, 5), (100, 2)]
)
def test_dense_matches_with_multiple_names_per_customer(spark, customers, large_circle):
    rng = random.Random(customers)
    names = ["".join(rng.choices("a😀", k=rng.randint(7, 10))) for _ in range(200)]
    customer_ids = [None, *(f"C{number}" for number in range(customers))]
    accounts = [
        (rng.choice(customer_ids), name)
        for name in [*names, None, *[" AAAAaaaa\t"] * 100]
    ]
    assert_matches_brute_force(spark, accounts, large_circle=large_circle)


def test_detects_edit_at_any_position_in_long_name(spark):
    rng, names = random.Random(4), []
    for length in (63, 64, 65, 128, 200):
        name = "".join(rng.choices("abcdefgh", k=length))
        for i in {0, 62, 63, 64, 127, length - 1, length}:
            names += [
                name,
                name[:i] + "é" + name[i:],
                name[:i] + "é" + name[i + 1 :],
                name[:i] + name[i + 1 :],
            ]
    assert_matches_brute_force(
        spark, [(f"C{number}", name) for number, name in enumerate(sorted(set(names)))]
    )


def test_detects_edit_in_either_half_of_name(spark):
    rng, names = random.Random(5), []
    for length in (8, 9, 129, 130):
        for i in range(length + 1):
            for inserted, removed in (("é", 0), ("é", 1), ("", 1)):
                name = "".join(rng.choices("abcdefgh", k=length))
                names.append((name, name[:i] + inserted + name[i + removed :]))
    pairs = [
        [(f"C{number}", original), (f"D{number}", edited)]
        for number, (original, edited) in enumerate(names)
    ]
    result = similar_customer_names(
        table(spark, "customer_id string, customer_name string", sum(pairs, []))
    )
    assert_same_rows(
        rows(result), [row for pair in pairs for row in brute_force_similar_names(pair)]
    )


def test_shuffles_few_rows_per_name_instead_of_one_per_character(spark):
    rng = random.Random(6)
    accounts = [
        (f"C{number}", "".join(rng.choices("abcdefgh", k=40))) for number in range(100)
    ]
    with mock.patch.object(
        similarity, "materialise", wraps=similarity.materialise
    ) as spy:
        assert_matches_brute_force(spark, [*accounts, ("typo", accounts[0][1] + "x")])
    assert (
        len(accounts)
        < sum(count_shuffled_rows(call.args[0]) for call in spy.call_args_list)
        < 8 * len(accounts)
    )


def test_common_name_prefix_does_not_cause_skew(spark, as_if_large):
    accounts = [
        (f"C{number}", f"housing trust no. {number * 37}") for number in range(200)
    ]
    with mock.patch.object(
        similarity, "_shared_patterns", wraps=similarity._shared_patterns
    ) as spy:
        assert_matches_brute_force(
            spark, [*accounts, ("typo", "hosing trust no. 3700")]
        )
    rows_per_key = spy.call_args_list[0].args[0].groupBy("other_half").count()
    avg_partition_size = sum(len(name) for _, name in accounts) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert max(count for _, count in rows(rows_per_key)) < avg_partition_size / 2


def test_handles_null_empty_and_duplicate_names(spark):
    accounts = [
        ("C1", ""),
        ("C2", " \t"),
        ("C3", "a"),
        ("C3", "A"),
        ("C4", "ab"),
        ("C5", None),
        (None, "a"),
    ] * 2
    accounts_df = table(spark, "customer_id string, customer_name string", accounts)
    expected = [
        ("C1", 2, "C2", 0),
        ("C2", 2, "C1", 0),
        ("C3", 3, "C1", 1),
        ("C4", 1, "C3", 1),
    ]
    assert rows(similar_customer_names(accounts_df, min_length=0)) == expected
    assert rows(similar_customer_names(accounts_df)) == []


def test_customer_with_many_common_names_is_counted_once(spark, as_if_large):
    common_names = [letter * 8 for letter in "abcdefghijk"]
    accounts = [
        (f"C{name}{number}", name) for name in common_names for number in range(3)
    ]
    assert_matches_brute_force(
        spark,
        [*accounts, *[("agent", name) for name in common_names], ("typo", "aaaaaaab")],
        large_circle=3,
    )


def test_join_output_scales_linearly_with_common_name_combinations(spark, monkeypatch):
    join_results = []
    lookup_join = similarity.lookup_join

    def lookup_join_spy(*args, **kwargs):
        join_results.append(lookup_join(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(similarity, "lookup_join", lookup_join_spy)
    monkeypatch.setattr(similarity, "pair_join", None)
    rows_per_combination = []
    for letters in ("abcdefghijkl", "abcdefghijklmnopq"):
        pairs = list(combinations(letters, 2))
        join_results.clear()
        assert_matches_brute_force(
            spark,
            [("".join(pair), letter * 8) for pair in pairs for letter in pair],
            large_circle=5,
        )
        rows_per_combination.append(max(df.count() for df in join_results) / len(pairs))
    assert rows_per_combination == [3, 3]
