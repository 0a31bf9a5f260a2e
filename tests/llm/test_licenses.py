"""Tests for license notice detection. The misspellings are deliberate, synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm import queries
from marginbook.llm.crosscheck import EXACT_LICENSE_POSITIONS_SQL
from marginbook.llm.licenses import NOTICES, Notice, NoticeMatcher, find_notices
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    run_sql,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    physical_plan,
    collect_values,
)


def find_notice_matches(text: str, notices=NOTICES) -> list[tuple]:
    _, spans = NoticeMatcher(notices).scan(text.encode())
    return [
        (label, edits, first_word, text[start:stop])
        for label, _, edits, first_word, start, stop in spans
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_span_offsets_refer_to_original_text():
    assert find_notice_matches(
        "© Ünï 2020 -- ALL  Rights,\nReserved. GNU Genral Public Licence!"
    ) == [
        ("reserved", 0, 3, "ALL  Rights,\nReserved"),
        ("gpl", 2, 7, "Genral Public Licence"),
    ]


def test_ignores_partial_words_and_matches_over_edit_limit():
    assert (
        find_notice_matches("acc by, cc bye, ccby, écc by and all lights observed")
        == []
    )


def test_reports_all_overlapping_exact_matches():
    spans = find_notice_matches("ha ha ha ha", [Notice("laugh", "Ha, ha!", 2)])
    assert [(edits, first_word) for _, edits, first_word, _ in spans] == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab", min_size=1, max_size=4), max_size=9), st.integers(0, 3))
def test_seeded_search_covers_all_brute_force_matches(words, max_edits):
    phrase = "ab bab aab"
    edits_by_span = {
        (first, last): edit_distance(" ".join(words[first : last + 1]), phrase)
        for last in range(len(words))
        for first in range(last + 1)
    }
    spans = find_notice_matches(" ".join(words), [Notice("x", phrase, max_edits)])
    reported = {
        (first_word, first_word + text.count(" ")): edits
        for _, edits, first_word, text in spans
    }
    assert all(
        edits_by_span[span] == edits <= max_edits for span, edits in reported.items()
    )
    for (first, last), edits in edits_by_span.items():
        overlapping_edits = [
            n
            for (start, stop), n in reported.items()
            if start <= last and first <= stop
        ]
        assert edits > max_edits or min(overlapping_edits) <= edits
        assert edits > 0 or (first, last) in reported


def test_preserves_edge_case_rows_and_fully_scans_long_texts(spark):
    rows = [*edge_case_documents(), (20, f"{random_text(1, 300_000)} CC BY")]
    result_df = find_notices(make_documents_df(spark, rows))
    assert result_df.count() == len(rows)
    assert collect_values(result_df.where("doc_id < 4"), "n_words") == [(0,)] * 3
    spans_df = result_df.selectExpr("doc_id", "inline(spans)")
    assert collect_values(spans_df, "doc_id", "label", "first_word") == [
        (20, "cc-by", 300_000)
    ]
    assert find_notices(make_documents_df(spark, [])).count() == 0


def test_notice_length_must_exceed_max_edits():
    with pytest.raises(ValueError, match="edits"):
        NoticeMatcher([Notice("x", "ab", 2)])


def test_report_extends_base_labels_with_fuzzy_and_additional_matches(spark, tmp_path):
    rows = [(1, "CC BY-NC, al rights reserved"), (2, "al rights reserved"), (3, None)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_by_key(
        queries.license_report(spark, str(tmp_path)).drop("spans"), "doc_id"
    )
    assert [tuple(report[doc_id].values())[1:] for doc_id in (1, 2, 3)] == [
        (6, 1, 0, 0, "cc-by", "cc-by,cc-by-nc,reserved", 1),
        (3, 0, None, None, "", "reserved", pytest.approx(18 / 19)),
        (0, 0, None, None, "", "", 0),
    ]


def test_sample_exact_positions_match_reference_sql(spark, sample_dir):
    expected = run_sql(EXACT_LICENSE_POSITIONS_SQL, sample_dir)
    report_df = queries.license_report(spark, sample_dir)
    assert_same_rows(report_df.select(expected.column_names), expected)
    assert "Exchange" not in physical_plan(report_df)
