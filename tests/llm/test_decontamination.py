"""Tests for detecting copied and re-parameterised benchmark questions, using synthetic data."""

import re

import pyarrow as pa
import pytest

from marginbook.llm import decontamination, queries
from marginbook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    with_template,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    run_sql,
    table,
)
from tests.support import (
    collect_by_key,
    physical_plan,
    override_settings,
    collect_values,
)

QUESTION_TEMPLATE = (
    "{0} walks {3} {4} to school and {1} walks twice as far as {2} does. "
    "How many {4} do they walk in all?"
)
QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", "5", "miles")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (7, QUESTION),
    (2, "name the longest river"),
    (3, "2 4 8 16 32 64 128 256 512"),
    (4, "yes"),
    (5, None),
    (None, ""),
]


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.fixture(scope="module")
def found(spark):
    texts = {
        "verbatim": QUESTION,
        "lower": QUESTION.lower().replace(".", "\n"),
        "upper": QUESTION.upper(),
        "new values": QUESTION_TEMPLATE.format(
            "Olga", "Raj", "Olga", "1,200.5", "meters"
        ),
        "one name became two": QUESTION_TEMPLATE.format(
            "Olga", "Raj", "Sam", "5", "miles"
        ),
        "two names became one": QUESTION_TEMPLATE.format(
            "Olga", "Olga", "Olga", "5", "miles"
        ),
        "a short part": QUESTION[:45],
        "a long part": QUESTION[:77],
        "short item": "Name the longest river.",
        "same numbers": "2 4 8 16 32 64 128 256 512",
        "other numbers": "1 2 3 4 5 6 7 8 9 10 11",
        "one word": "yes",
    }
    rows = [
        (n, f"{random_text(n, 55 + n)} {text} {random_text(n)}")
        for n, text in enumerate(texts.values())
    ]
    matches_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    return {
        list(texts)[doc_id]: row
        for doc_id, row in collect_by_key(matches_df, "doc_id").items()
    }


def test_template_replaces_values_with_typed_slots(spark):
    texts_df = table(
        spark, [("If Ann pays $3.50 for two kg, is she Rich?",)], text=pa.string()
    )
    expected = "if <name> pays <unit> <number> for <number> <unit> is <pronoun> <name>"
    assert with_template(texts_df).first().template == expected.split()


def test_matching_is_case_insensitive(found):
    for name in ("verbatim", "lower", "upper"):
        row = found[name]
        assert (row["item_id"], row["coverage"], row["changed_slots"]) == (1, 1, 0)
        assert row["first_token"] == 55 + row["doc_id"]


def test_substituted_values_match_only_when_consistent(found):
    row = found["new values"]
    assert (row["coverage"], row["changed_slots"], row["consistency"]) == (1, 6, 1)
    assert "one name became two" not in found
    assert "two names became one" not in found


def test_short_and_numeric_matches_use_stricter_criteria(found):
    assert {"a long part", "short item", "same numbers"} <= set(found)
    assert not {"a short part", "other numbers", "one word"} & set(found)


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    contaminated_rows = [
        (None, QUESTION),
        (5, QUESTION),
        (5, QUESTION),
        (20, random_text(1, 200_000) + QUESTION),
    ]
    docs_df = make_documents_df(spark, edge_case_documents() + contaminated_rows)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    assert collect_values(find_contamination(docs_df, benchmark_df), "doc_id") == [
        (5,),
        (20,),
        (None,),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    expected_df = make_documents_df(spark, edge_case_documents())
    assert collect_values(clean_df, *clean_df.columns) == collect_values(
        expected_df, *expected_df.columns
    )


def test_common_phrase_generates_no_candidates_but_counts_toward_match(
    spark, monkeypatch
):
    phrase = "which of the following statements is the most accurate"
    shared_prefix = random_text(999, 15)
    items = [
        (n, f"{phrase} q{chr(0x4E00 + n)} {random_text(n, 12)}") for n in range(300)
    ]
    items += [(n, f"{shared_prefix} {random_text(n, 12)}") for n in (300, 301)]
    rows = [(n, f"{random_text(n + 400, 20)} {phrase} today") for n in range(300)]
    rows += [
        (300, items[7][1]),
        (301, " ".join(items[8][1].split()[:13])),
        (302, shared_prefix),
    ]
    pair_counts = []
    original_alignments = decontamination._alignments

    def alignments_spy(hits):
        pair_counts.append(hits.select("document", "item").distinct().count())
        return original_alignments(hits)

    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    matches_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_values(matches_df, "doc_id", "item_id", "matched_tokens") == [
        (300, 7, 22),
        (301, 8, 13),
        (302, 300, 15),
        (302, 301, 15),
    ]
    assert pair_counts == [4]


def test_empty_tables_produce_no_matches(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    docs_df = make_documents_df(spark, [(1, QUESTION)])
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 1


def test_finds_matches_when_benchmark_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("marginbook.llm.decontamination.MAX_BROADCAST_WINDOWS", 0)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs_df = make_documents_df(spark, [(1, QUESTION), (2, random_text(2))])
        matches_df = find_contamination(
            docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)
        )
        assert "Broadcast" not in physical_plan(matches_df)
        assert collect_values(matches_df, "doc_id", "item_id") == [(1, 1)]


def test_sample_matches_equal_verbatim_copies_without_udfs_or_cross_joins(
    spark, sample_dir
):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    expected = {tuple(row.values()) for row in run_sql(sql, sample_dir).to_pylist()}
    matches_df = queries.benchmark_matches(spark, sample_dir)
    assert set(collect_values(matches_df, "doc_id", "item_id")) == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(matches_df)
    )
