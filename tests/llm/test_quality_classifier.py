"""Test word vectors against a brute-force reference and the classifier on held-out rows.

Both the high-quality and low-quality texts are synthetic.
"""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenantlens.llm import jobs
from tenantlens.llm.network import fit_temperature, train_network
from tenantlens.llm.quality_classifier import (
    compute_calibration_curve,
    fit_quality_model,
    score_quality,
)
from tenantlens.llm.random_indexing import (
    fit_word_vectors,
    index_vector_positions,
    hash_tokens,
)
from tests.comparing import assert_rows, to_sorted_rows
from tests.llm.samples import CLASHING_NAMES, EDGE_CASE_ROWS, documents, random_text

BUCKETS, DIMENSIONS = 1024, 16


def hash_to_buckets(text, num_buckets=BUCKETS):
    return hash_tokens(pa.array([text or ""]), num_buckets)[1:].tolist()


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_tokenizes_words_symbol_runs_and_line_breaks():
    tokens = ["über", "!!", "the", ",", "\n", "extraordinarily", "A1", "LOUD"]
    token_buckets = [hash_to_buckets(token, 1 << 20) for token in tokens]
    text_buckets = hash_to_buckets("  über!! The,\nExtraordinarily\tA1 LOUD", 1 << 20)
    assert [[bucket] for bucket in text_buckets] == token_buckets and len(
        set(text_buckets)
    ) == len(tokens)
    assert [min(3, bucket >> 16) for bucket in text_buckets] == [3, 2, 3, 2, 2, 3, 1, 0]


def test_word_vectors_and_pooled_features_match_reference(spark):
    index_vectors = np.zeros((BUCKETS, DIMENSIONS))
    np.put_along_axis(
        index_vectors,
        index_vector_positions(BUCKETS, DIMENSIONS).T,
        [1, -1, 1, -1],
        axis=1,
    )
    assert (np.abs(index_vectors).sum(axis=1) == 4).all()
    context_vectors = np.zeros_like(index_vectors)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    for text in texts:
        for left, right in pairwise(hash_to_buckets(text)):
            context_vectors[left] += np.roll(index_vectors[right], 1)
            context_vectors[right] += np.roll(index_vectors[left], -1)
    unit_vectors = np.array(
        [row / np.linalg.norm(row) if row.any() else row for row in context_vectors]
    )
    vectors = fit_word_vectors(
        documents(spark, EDGE_CASE_ROWS, clashing=True), BUCKETS, DIMENSIONS
    )
    assert vectors.table == pytest.approx(unit_vectors, abs=1e-6)

    def compute_pooled_features(tokens):
        groups = [tokens, list(set(tokens))]
        means = [
            unit_vectors[group].sum(axis=0) / max(len(group), 1) for group in groups
        ]
        repeat_count = sum(
            tokens[i] in tokens[i - 2 : i] for i in range(2, len(tokens))
        )
        log_counts = [np.log1p(len(group)) for group in groups]
        return [*means[0], *means[1], *log_counts, repeat_count / max(len(tokens), 1)]

    expected = [compute_pooled_features(hash_to_buckets(text)) for text in texts]
    assert vectors.pooled(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = train_network(points[:2000], labels[:2000], hidden_units=16)
    assert (
        (network.probabilities(points[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.97


@pytest.mark.parametrize("overstatement", [0.5, 1, 3])
def test_fit_temperature_recovers_logit_scale(overstatement):
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    temperature = fit_temperature(overstatement * logits, labels)
    assert temperature == pytest.approx(overstatement, rel=0.06)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    labels_pdf = pq.read_table(data_dir / "labels.parquet").to_pandas()
    scored_pdf = jobs.quality_scores(spark, str(data_dir)).toArrow().to_pandas()
    assert len(scored_pdf) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    assert (
        scored_pdf.held_out
        == [zlib.crc32(b"%d" % n) % 3 == 1 for n in scored_pdf.doc_id]
    ).all()
    assert (
        scored_pdf.predicted == (scored_pdf.score >= 0.5)
    ).all() and scored_pdf.score.between(0, 1).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.95
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() < 0.01
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.quality.mean(), abs=0.01
    )


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, corpus_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        jobs.quality_scores(spark, str(tmp_path)),
        jobs.quality_scores(spark, corpus_dir),
    )


def test_scores_edge_case_rows_independently(spark):
    synthetic_rows = [
        (n, random_text(n, 60).replace(" ", " " if n % 2 else " ## "))
        for n in range(100, 160)
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + synthetic_rows, clashing=True)
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (4, None),
        (5, 7),
        (6, 1),
        (6, 1),
        (7, 0),
        (7, 1),
        (99, 0),
    ]
    labels_df = make_labels_df(
        spark, [(n, n % 2) for n in range(100, 140)] + edge_case_labels
    )
    model = fit_quality_model(
        docs_df, labels_df, fit_word_vectors(docs_df, BUCKETS, DIMENSIONS)
    )
    scored_df = score_quality(docs_df, model)
    assert (
        set(scored_df.columns) == {*docs_df.columns, "predicted"} >= set(CLASHING_NAMES)
    )
    rows = scored_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS + synthetic_rows
    assert [row.predicted for row in rows[-20:]] == [0, 1] * 10
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1
    assert len({row.score for row in rows if row.doc_id == 6}) == 1
    assert score_quality(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("ratings", "score"), [([], 0.5), ([(1, 1), (2, 1), (3, 1)], 0.75)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, ratings, score):
    docs_df = documents(spark, [(1, "a b"), (2, "c"), (3, None)])
    vectors = fit_word_vectors(docs_df.limit(0), BUCKETS, DIMENSIONS)
    model = fit_quality_model(
        docs_df, make_labels_df(spark, ratings), vectors, max_examples=2
    )
    assert_rows(
        score_quality(docs_df, model).select("score", "predicted"), [(score, 1)] * 3
    )


def test_saved_model_reproduces_scores_without_labels(spark, corpus_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    report_df = jobs.train_quality_model(spark, corpus_dir, model_dir=model_dir)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected_df = jobs.quality_scores(spark, corpus_dir)
    actual_df = jobs.apply_quality_model(spark, str(tmp_path), model_dir=model_dir)
    assert to_sorted_rows(actual_df) == to_sorted_rows(expected_df.drop("held_out"))
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    assert_rows(
        report_df, compute_calibration_curve(expected_df.where("held_out"), labels_df)
    )


def test_calibration_curve_compares_score_bins_with_labels(spark):
    scores = [
        (1, 1.0),
        (1, 1.0),
        (2, 0.5),
        (3, 0.2),
        (4, 0.0),
        (5, None),
        (None, 0.9),
        (6, 0.9),
    ]
    scored_df = spark.createDataFrame(scores, "doc_id long, score double")
    scored_df = scored_df.selectExpr("*", "'extra' AS quality")
    labels_df = make_labels_df(
        spark, [(1, 1), (1, 1), (2, 1), (3, 1), (4, 0), (5, 1), (None, 1), (6, 7)]
    )
    expected = [(0.0, 2, 0.1, 0.5, 0.75, 1.0), (0.5, 2, 0.75, 1.0, 1.0, 2 / 3)]
    assert_rows(compute_calibration_curve(scored_df, labels_df, bands=2), expected)
    assert_rows(
        compute_calibration_curve(scored_df, labels_df.where("quality = 0")),
        [(0.0, 1, 0.0, 0.0, 0.0, None)],
    )
    assert compute_calibration_curve(scored_df.limit(0), labels_df).count() == 0
