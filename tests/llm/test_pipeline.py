import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, rows, table
from tests.llm.corpora import (
    assert_passed_through,
    random_clean_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING_COLUMNS = ("kept", "size", "copies", "is_first", "n_removed_lines", "decoded")

STORY = random_clean_text(1, 200)
FOOTER = random_clean_text(2, 8)
LONG = random_clean_text(3, 30_000)


def make_corpus(spark, records):
    corpus_rows = [
        (doc_id, text, None, source, text and len(text) or 0)
        for doc_id, text, source in records
    ]
    return with_clashing_columns(table(spark, SCHEMA, corpus_rows), *CLASHING_COLUMNS)


def test_pipeline_applies_every_stage(spark, tmp_path):
    short_text = random_clean_text(4, 20)
    records = [
        (1, f"{STORY}\n{FOOTER}", "web"),
        (2, "TOO SHORT", "web"),
        (3, f"{STORY}\n{FOOTER}", "web"),
        (4, f"{STORY} again", "web"),
        (5, f"{short_text}\n{FOOTER}", None),
    ]
    make_corpus(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    actual = rows(result, "doc_id", "n_chars", "round_trips")
    assert actual[-3:] == [(5, len(short_text), True)] * 3
    assert actual[:-3] in ([], [(1, len(records[0][1]), True)])
    assert_passed_through(result, *CLASHING_COLUMNS)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [3, 3, None]),
        ("line_dedup", [1, 2, 3, 3, None]),
        ("near_duplicates", [1, 2, 3, None]),
        ("source_mix", [1, 2, 3, 3, None]),
        ("bpe_tokens", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, kept):
    input_df = make_corpus(
        spark,
        [
            (1, None, None),
            (2, "", None),
            (3, STORY, None),
            (3, STORY, None),
            (None, LONG, None),
        ],
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, input_df, "")
    assert_same_rows(rows(result, "doc_id"), [(doc_id,) for doc_id in kept])
    assert_passed_through(result, *CLASHING_COLUMNS)
    assert result.dtypes == input_df.dtypes or name == "bpe_tokens"


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
