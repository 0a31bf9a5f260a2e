"""Tests for URL classification. All hosts and pages are synthetic."""

from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from marginbook.llm import queries, urls
from marginbook.llm.crosscheck import URL_RULES_SQL
from tests.llm.support import make_pages_df, run_sql, table
from tests.support import assert_same_rows, collect_by_key, collect_values

COSTS = {"a": 5.0, "ab": 3.0, "ba": 2.5, "aab": 4.0, "bbb": 12.0}


def run_url_verdicts(spark, data_dir, rows):
    make_pages_df(spark, rows).write.parquet(f"{data_dir}/pages.parquet")
    return queries.url_verdicts(spark, str(data_dir))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(name):
    def total_cost(words):
        return sum(
            COSTS.get(word, 6 + urls.UNKNOWN_LETTER_COST * len(word)) for word in words
        )

    offsets = range(1, len(name))
    splits = (
        [0, *cuts, len(name)]
        for n in range(len(name))
        for cuts in combinations(offsets, n)
    )
    min_cost = min(
        total_cost(name[start:stop] for start, stop in pairwise(split))
        for split in splits
    )
    matches = [
        (i, word)
        for i in range(len(name))
        for word in COSTS
        if name.startswith(word, i)
    ]
    words = urls.segment_words(
        name, [(i, len(word), COSTS[word]) for i, word in matches], 6
    )
    assert "".join(words) == name
    assert total_cost(words) == pytest.approx(min_cost)


def test_vocabulary_excludes_markup_scripts_and_hostnames(spark):
    html = "<p class=x>Pen, pen &amp; ink</p><script>a = '</p>'</script> at penisland.example"
    vocabulary = urls.count_words(
        make_pages_df(spark, [(1, None, html), (2, None, None)]), ["ink", "new"]
    )
    assert collect_values(vocabulary, "word", "count") == [
        ("at", 1),
        ("ink", 1),
        ("new", 1),
        ("pen", 2),
    ]


def test_naive_bayes_scores_tokenized_hosts_and_paths(spark):
    vocabulary = [(word, 100) for word in ("free", "casino", "news", "test")]
    vocabulary = table(spark, vocabulary, word=pa.string(), count=pa.int64())
    raw_urls = [
        "x://freecasino.test/win",
        "x://freenews.test",
        "x://news.test",
        "x://qqcasino/Win2",
    ]
    tokenized = urls.tokenize_urls(
        table(spark, zip(raw_urls), url=pa.string()), vocabulary
    )
    examples = urls.label_by_words(tokenized.where("host != 'qqcasino'"), ["casino"])
    held_out = collect_by_key(urls.score_addresses(tokenized, examples), "host")[
        "qqcasino"
    ]
    assert (held_out["host_words"], held_out["path_words"]) == (
        ["qq", "casino"],
        ["win"],
    )
    odds = 1 / 2 * ((1.1 / 4.5) / (0.1 / 5.5)) ** 2
    assert held_out["score"] == pytest.approx(odds / (1 + odds))


def test_rules_override_word_scores_and_edge_case_urls_are_classified(spark, tmp_path):
    long_host = "a" * 5000
    cases = [
        (
            "HTTP://M.Example.ORG/en/12?/es/",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/#a", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?u=a://b/", "example.org", "", None, "allow"),
        ("http://bestcasino.org/", "bestcasino.org", "/", "org/", "allow"),
        ("http://bestcasino.net/", "bestcasino.net", "/", None, "block"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        (f"http://{long_host}", long_host, "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(n, case[0], "best") for n, case in enumerate(cases)]
    result = run_url_verdicts(spark, tmp_path, [*rows, rows[-1], (None, None, None)])
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    expected += [expected[-1], (None, *cases[-1][1:])]
    assert (
        collect_values(result, "page_id", "host", "path", "rule", "verdict") == expected
    )


def test_block_takes_precedence_when_rules_tie(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("a.test", "/", "block"),
        ("a.test", None, "allow"),
    ]
    rules = table(
        spark, rules * 2, host=pa.string(), path=pa.string(), verdict=pa.string()
    )
    empty_scores = rules.limit(0).withColumns(
        {"score": lit(0.0), "host_words": array(lit(""))}
    )
    result = urls.classify_urls(
        make_pages_df(spark, [(1, "x://a.test/b", None)]), rules, empty_scores
    )
    assert collect_values(result, "rule", "verdict") == [("a.test/", "block")]


def test_empty_input_produces_no_verdicts(spark, tmp_path):
    assert run_url_verdicts(spark, tmp_path, []).count() == 0


def test_sample_rules_match_reference_sql_and_blocklisted_hosts_are_blocked(
    spark, sample_dir
):
    expected = run_sql(URL_RULES_SQL, sample_dir)
    result = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    for host, verdict in collect_values(
        result.where("rule IS NULL"), "host", "verdict"
    ):
        assert (verdict == "block") == any(
            word in host for word in queries.BLOCKLIST_WORDS
        ), host
