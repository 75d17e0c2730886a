"""Test resampling a corpus to target domain weights."""

import re

import numpy as np
import pytest

from tenantlens.llm.jobs import LANGUAGE_TARGETS, domain_mix
from tenantlens.llm.mixing import (
    FEATURES,
    fit_domain_model,
    fit_sampling_rates,
    resample,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text

LABELS_SCHEMA = "doc_id long, domain string"


def expected_tokens(rows, domain):
    return sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)


@pytest.fixture(scope="module")
def blends(spark):
    """Return documents mixing two vocabularies and a model fit on the mostly single-domain ones."""
    rows = [
        (n, "law " * (n % 11) + "code " * (10 - n % 11) + "the " * (n % 7))
        for n in range(220)
    ]
    labels = [
        (n, "law" if n % 11 > 5 else "code") for n in range(220) if n % 11 in (2, 8)
    ]
    docs = documents(spark, rows)
    return docs, fit_domain_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_job_meets_target_weights(spark, corpus_dir, corpus, ratings, capsys):
    result = domain_mix(spark, corpus_dir)
    rows = result.collect()
    total_tokens = sum(row.n_tokens for row in rows)
    assert len(rows) == len(corpus)
    for domain, weight in {**LANGUAGE_TARGETS, "low_quality": 0}.items():
        assert expected_tokens(rows, domain) / total_tokens == pytest.approx(
            weight, abs=0.005
        )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies for row in rows) == pytest.approx(
        sum(row.rate for row in rows), rel=0.05
    )

    lang_by_id = {doc["doc_id"]: doc["lang"] for doc in corpus}
    unlabeled = [row for row in rows if row.doc_id not in ratings and row.rate > 0.5]
    assert (
        np.mean([row.posteriors[lang_by_id[row.doc_id]] > 0.5 for row in unlabeled])
        >= 0.97
    )
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize("max_rate", [4.0, 1.2])
def test_soft_membership_token_totals_match_reference_gradient_descent(
    blends, max_rate
):
    rows = fit_sampling_rates(
        *blends, {"code": 1, "law": 4}, max_rate=max_rate, tolerance=1e-3
    ).collect()
    posteriors = np.array(
        [[row.posteriors["code"], row.posteriors["law"]] for row in rows]
    )
    assert ((posteriors > 0.2) & (posteriors < 0.8)).mean() > 0.2
    tokens = posteriors * np.array([[row.n_tokens] for row in rows])
    rates = np.ones(len(rows))
    target_tokens = np.array([0.2, 0.8]) * tokens.sum()
    for _ in range(5000):
        rates = np.clip(
            rates - posteriors @ ((rates @ tokens - target_tokens) / tokens.sum(0)),
            0,
            max_rate,
        )
    actual_tokens = [expected_tokens(rows, domain) for domain in ("code", "law")]
    assert actual_tokens == pytest.approx(rates @ tokens, abs=0.01 * tokens.sum())
    assert (actual_tokens == pytest.approx(target_tokens, abs=0.01 * tokens.sum())) == (
        max_rate == 4
    )


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    labels = [
        (5, "a"),
        (5, "a"),
        (9, "b"),
        (1, "b"),
        (None, "c"),
        (6, None),
        (404, "d"),
    ]
    model = fit_domain_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.domains == ["a", "b"]
    rates_df = fit_sampling_rates(docs, model, {"a": 1, "b": 1, "unheard of": 5})
    rows = rates_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert rows[0].n_tokens == 0 and rows[0].posteriors == pytest.approx(
        {"a": 1 / 3, "b": 2 / 3}
    )
    assert rows[5] == rows[6] and rows[5].domain == "extra"
    assert resample(rates_df).count() == sum(row.copies for row in rows)


def test_handles_empty_labels_and_input_and_rejects_negative_weights(spark, blends):
    docs, model = blends
    untrained = fit_domain_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert {
        row.rate
        for row in fit_sampling_rates(docs, untrained, {"law": 1}, 0.5).collect()
    } == {0.5}
    assert fit_sampling_rates(documents(spark, []), model, {"law": 1}).collect() == []
    with pytest.raises(ValueError):
        fit_sampling_rates(docs, model, {"law": -1})


def test_posteriors_and_rates_match_reference(blends, caplog):
    rows = fit_sampling_rates(
        *blends, {"code": 1, "law": 4}, tolerance=0, max_steps=5
    ).collect()
    assert "not settled after 5 steps" in caplog.text
    counts = np.array(
        [[*map(row.text.split().count, ("code", "law", "the"))] for row in rows]
    )
    domain_counts = np.array(
        [counts[remainder::11].sum(axis=0) for remainder in (2, 8)]
    )
    log_likelihoods = np.log(
        (domain_counts + 1) / (domain_counts.sum(axis=1, keepdims=True) + FEATURES)
    ).round(3)
    lengths = counts.sum(axis=1, keepdims=True)
    scores = np.exp(counts @ log_likelihoods.T / np.sqrt(lengths))
    posteriors = scores / scores.sum(axis=1, keepdims=True)
    tokens = posteriors * lengths
    rates = np.ones(len(rows))
    for _ in range(5):
        residuals = (rates @ tokens - np.array([0.2, 0.8]) * tokens.sum()) / tokens.sum(
            axis=0
        )
        rates = np.clip(rates - posteriors @ residuals, 0, 4)
    assert [row.posteriors["law"] for row in rows] == pytest.approx(posteriors[:, 1])
    assert [row.rate for row in rows] == pytest.approx(rates)


def test_many_domains_without_targets_keep_their_proportions(spark, caplog):
    texts = [random_text(n, 20).replace(" ", f"{n} ") * 9 for n in range(200)]
    docs = documents(spark, enumerate(texts * 2))
    labels = spark.createDataFrame([(n, f"d{n}") for n in range(200)], LABELS_SCHEMA)
    rows = fit_sampling_rates(
        docs, fit_domain_model(docs, labels), {"d0": 1, "d1": 0}, 0.5
    ).collect()
    expected = [1.0, 0.0, *[0.5] * 198] * 2
    assert [row.rate for row in rows] == pytest.approx(expected, abs=0.01)
    assert "'d199'" in caplog.text and "keep their share" in caplog.text
