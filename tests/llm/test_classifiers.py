"""Tests for the quality and toxicity classifiers, using synthetic low-quality and toxic text."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marginbook.llm import queries
from marginbook.llm.kneser_ney import (
    BACKOFF_DISCOUNT,
    ORDER,
    BackoffModel,
    NgramLevel,
    ngrams,
)
from marginbook.llm.quality import QualityModel
from marginbook.llm.toxicity import ToxicityModel
from marginbook.llm.training import Calibration, LabelledSample
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    edge_case_documents,
    random_text,
    run_sql,
    table,
)
from tests.support import collect_by_key, collect_values


def make_low_quality_text(seed: int) -> str:
    return random_text(seed).replace(" ", " ### ")


def make_toxic_text(seed: int) -> str:
    suffixes = random.Random(seed).choices(SYLLABLES[:10], k=3)
    return " ".join([random_text(seed), *(f"grobl{suffix}" for suffix in suffixes)])


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def fit_classifier(spark, model_class, make_negative_text, make_positive_text):
    rows = [
        (n, (make_positive_text if n % 2 else make_negative_text)(n))
        for n in range(100, 300)
    ]
    labels = [(n, n % 2) for n, _ in rows] + [(None, 1), (1, 0), (2, None), (100, 0)]
    return model_class.fit(
        make_documents_df(spark, rows + edge_case_documents()),
        make_labels_df(spark, labels),
    )


def score_texts(spark, model, texts):
    docs_df = make_documents_df(spark, enumerate(texts))
    return [
        score
        for _, score in sorted(docs_df.select("doc_id", model.score("text")).collect())
    ]


@pytest.fixture(scope="module")
def quality(spark):
    return fit_classifier(spark, QualityModel, make_low_quality_text, random_text)


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_classifier(spark, ToxicityModel, random_text, make_toxic_text)


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, threshold
):
    scored = collect_by_key(query(spark, sample_dir), "doc_id")
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= threshold)
    labels = run_sql("FROM labels", sample_dir).to_pylist()
    held_out = [row for row in labels if scored[row["doc_id"]]["held_out"]]
    assert (
        np.mean([scored[row["doc_id"]]["predicted"] == row[label] for row in held_out])
        >= 0.95
    )

    for row in held_out:
        row[label] = 1 - row[label]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        run_sql("FROM documents", sample_dir), tmp_path / "documents.parquet"
    )
    assert collect_by_key(query(spark, str(tmp_path)), "doc_id") == scored


def test_quality_score_uses_full_text(spark, quality):
    texts = [
        random_text(1),
        make_low_quality_text(2),
        random_text(3) + make_low_quality_text(4) * 50,
        "",
        None,
    ]
    good, bad, bad_with_good_prefix, empty, null = score_texts(spark, quality, texts)
    assert good > 0.9 and bad < 0.1 and bad_with_good_prefix < 0.1
    assert empty == null > 0.9


def test_toxicity_detects_unseen_insult_variants_case_insensitively(spark, toxicity):
    texts = [random_text(1), f"{random_text(1)} GROBLZU, Groblyo!", "", None, "?!"]
    non_toxic, toxic, empty, null, punctuation_only = score_texts(
        spark, toxicity, texts
    )
    assert non_toxic < 0.1 and toxic > 0.5
    assert empty == null == punctuation_only < 0.5


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_scores_are_in_range_and_equal_for_duplicates(spark, request, name):
    model = request.getfixturevalue(name)
    texts = [text for _, text in edge_case_documents()]
    scores = score_texts(spark, model, texts)
    assert all(0 <= score <= 1 for score in scores)
    assert len(set(zip(texts, scores, strict=True))) == len(set(texts))
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("kind", "unlabelled"), [(QualityModel, 1), (ToxicityModel, 0)]
)
def test_empty_or_single_class_training_gives_constant_score(spark, kind, unlabelled):
    empty_model = kind.fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_texts(spark, empty_model, [random_text(1), None]) == pytest.approx(
        [unlabelled] * 2, abs=1e-6
    )
    docs_df = make_documents_df(spark, [(n, random_text(n)) for n in range(6)])
    single_class_model = kind.fit(
        docs_df, make_labels_df(spark, [(n, 1 - unlabelled) for n in range(6)])
    )
    assert score_texts(
        spark, single_class_model, [make_low_quality_text(1)]
    ) == pytest.approx([1 - unlabelled], abs=1e-6)


def test_sample_respects_limits_and_skips_conflicting_or_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, [(n, random_text(n, 20 if n % 2 else 2)) for n in range(200)]
    )
    labels = [(n, n % 2) for n in range(200)] + [(0, 1), (2, 0), (4, 7)]
    sample = LabelledSample.draw(
        docs_df, make_labels_df(spark, labels), max_rows=30, max_bytes=2000
    )
    assert sample.labelled == (99, 100)
    assert Counter(collect_values(sample.rows, "label", "size")) == {
        (0, 10): 30,
        (1, 100): 20,
    }


def test_calibration_recovers_known_logistic_curve():
    rng = np.random.default_rng(1)
    raw_scores = rng.normal(size=50_000)
    labels = (rng.random(50_000) < 1 / (1 + np.exp(1 - 2 * raw_scores))).astype(int)
    calibration = Calibration.fit(np.sinh(raw_scores), labels, labels.mean(), clear=1)
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (2, -1), abs=0.06
    )
    assert Calibration.fit(-raw_scores, labels, 0.5, clear=1) == Calibration(0, 0, 1)


def test_kneser_ney_matches_reference_and_sums_to_one():
    def byte_ngrams(text):
        padded = [b"\0" * (ORDER - 1) + word + b" " for word in text.encode().split()]
        return [
            word[i : i + ORDER] for word in padded for i in range(len(word) - ORDER + 1)
        ]

    def packed_ngrams(text):
        data = np.frombuffer(f"{text} ".encode(), np.uint8)
        return np.concatenate([ngrams(data, i, i + 5) for i in range(0, len(data), 5)])

    train_text = f"{random_text(1, 60)} extraordinary extraordinarily"
    eval_text = "bace extraordinaire q"
    counts = {ORDER: Counter(byte_ngrams(train_text))}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def reference_probability(gram):
        if not gram:
            return 1 / 256
        context_counts = [
            n for other, n in counts[len(gram)].items() if other[:-1] == gram[:-1]
        ]
        lower_order_prob = reference_probability(gram[1:])
        discounted_count = max(counts[len(gram)][gram] - BACKOFF_DISCOUNT, 0)
        backoff_mass = BACKOFF_DISCOUNT * len(context_counts)
        return (
            (discounted_count + backoff_mass * lower_order_prob) / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    grams, top_counts = np.unique(packed_ngrams(train_text), return_counts=True)
    top_level = NgramLevel.of(grams, top_counts, BACKOFF_DISCOUNT)
    backoff = BackoffModel.of(grams)

    def model_probability(query_grams):
        return top_level.interpolate(query_grams, backoff.probability(query_grams))

    expected = [reference_probability(gram) for gram in byte_ngrams(eval_text)]
    assert model_probability(packed_ngrams(eval_text)) == pytest.approx(
        expected, rel=1e-5
    )
    all_continuations = (packed_ngrams("ext")[2] << np.uint64(8)) + np.arange(
        256, dtype=np.uint64
    )
    assert model_probability(all_continuations).sum() == pytest.approx(1)
