import hashlib
from itertools import pairwise

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorbook.llm import bpe, plans
from tenorbook.llm.corpus import read_table
from tests.helpers import assert_same_rows, rows, table
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    random_clean_text,
    with_clashing_columns,
)

PIECES = [
    *"  \n\t\r\x1c\x85 　'.!1²é́中😀",
    "'s",
    "'ll",
    "'re",
    "l",
    "the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(PIECES) | st.characters(max_codepoint=0x7FF), max_size=60
).map("".join)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.read_vocabulary(spark, plans.VOCABULARY)


@pytest.fixture(scope="module")
def in_one_go(vocabulary):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return [bpe.TreeEncoder(vocabulary, leaf_chars) for leaf_chars in (1, 7)]


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, TEXTS)
def test_tree_encoder_matches_single_pass_encoding_for_any_split(
    encoders, in_one_go, left, right
):
    expected = in_one_go(left + right)
    assert encoders[0].join(left, in_one_go(left), right, in_one_go(right)) == expected
    assert [encoder.encode(left + right) for encoder in encoders] == [
        expected,
        expected,
    ]


def reference_bpe_merge(text, vocabulary):
    """Within each piece, merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
    for piece in regex.findall(bpe.SPLIT_PATTERN, text):
        parts = (
            [piece.encode()]
            if piece.encode() in vocabulary
            else [bytes([byte]) for byte in piece.encode()]
        )
        while candidates := [
            (vocabulary[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in vocabulary
        ]:
            i = min(candidates)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        yield from (vocabulary[part] for part in parts)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tree_encoder_matches_reference_bpe_merge(encoders, vocabulary, text):
    assert encoders[1].encode(text) == list(reference_bpe_merge(text, vocabulary))


def test_edge_case_rows_encode_and_round_trip(spark, vocabulary, in_one_go):
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 150_001,
        "漢字、" * 5_000,
        "x" + " " * 9_000,
        random_clean_text(0, 50_000),
    ]
    input_df = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result = bpe.decode(bpe.encode(input_df, vocabulary), vocabulary, leaf_tokens=100)
    expected = [(text, in_one_go(text or ""), (text or "").encode()) for text in texts]
    assert_same_rows(rows(result, "text", "token_ids", "decoded"), expected)
    assert_passed_through(result)


def test_encode_and_verify_keeps_ids_aligned_with_rows_across_slices(
    spark, vocabulary, in_one_go
):
    texts = [None, *(f"text {number}" for number in range(2_500))]
    result = bpe.encode_and_verify(
        documents(spark, enumerate(texts), partitions=1), vocabulary, leaf_size=3
    )
    expected = [(text, in_one_go(text or ""), True) for text in texts]
    assert_same_rows(rows(result, "text", "token_ids", "round_trips"), expected)


def test_encodes_over_a_million_consecutive_spaces(vocabulary):
    tokens_by_rank = {rank: token for token, rank in vocabulary.items()}
    text = "a" + " " * 1_100_000 + "b"
    assert (
        b"".join(
            tokens_by_rank[rank]
            for rank in bpe.TreeEncoder(vocabulary, 300_000).encode(text)
        )
        == text.encode()
    )


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [None], [-1], [len(vocabulary)], [vocabulary[b"\xc3"]]]
    result = bpe.decode(
        table(spark, "n int, token_ids array<int>", enumerate(token_id_lists)),
        vocabulary,
    )
    assert rows(result, "n", "decoded") == list(
        enumerate([None, b"", None, None, None, b"\xc3"])
    )


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_plan_digests_match_single_pass_encoding(spark, sample_book, in_one_go):
    expected = []
    for doc_id, text in rows(
        read_table(spark, sample_book, "documents"), "doc_id", "text"
    ):
        ids = in_one_go(text)
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(rows(plans.bpe_round_trip(spark, sample_book)), expected)
