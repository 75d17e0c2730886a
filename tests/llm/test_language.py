"""Test language identification."""

import hashlib
import zlib

import numpy as np
import regex

from tenantlens.llm.jobs import document_languages
from tenantlens.llm.language import TrigramEncoder, fit_prototypes, identify_languages
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text


def reference_profile(text, dimensions):
    def encode_letter(letter):
        bits = np.frombuffer(
            hashlib.shake_256(letter.encode()).digest(dimensions // 8), np.uint8
        )
        return 1 - 2 * np.unpackbits(bits).astype(int)

    padded = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
    trigrams = [word[n : n + 3] for word in padded for n in range(len(word) - 2)]
    return sum(
        np.roll(encode_letter(a), 16) * np.roll(encode_letter(b), 8) * encode_letter(c)
        for a, b, c in trigrams
    )


def test_profile_is_sum_of_trigram_vectors():
    text = f"Größe, 漢字 и 42 ДОМА! {random_text(1, 200)}"
    assert (TrigramEncoder(256).profile(text) == reference_profile(text, 256)).all()


def test_long_text_is_not_truncated():
    text = random_text(2, 50) + " "
    assert (
        TrigramEncoder(64).profile(text * 9000) == 9000 * reference_profile(text, 64)
    ).all()


def test_held_out_accuracy(spark, corpus_dir, corpus):
    rows = {row.doc_id: row for row in document_languages(spark, corpus_dir).collect()}
    held_out = [
        doc for doc in corpus if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert {row.doc_id for row in rows.values() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        >= 0.97
    )
    assert len(rows) == len(corpus) and all(
        0 <= row.score <= 1 for row in rows.values()
    )


def test_handles_edge_case_rows_and_ties(spark):
    examples = [
        ("b", "same words"),
        ("a", "same words"),
        (None, "x"),
        ("c", None),
        ("d", "123"),
    ]
    prototypes = fit_prototypes(
        spark.createDataFrame(examples, "lang string, text string")
    )
    assert prototypes.languages == ["a", "b"]
    rows = [*EDGE_CASE_ROWS, (20, "12 + 3 ½ 🙂")]
    result = identify_languages(
        documents(spark, rows, clashing=True), prototypes
    ).collect()
    assert [(row.doc_id, row.lang_pred) for row in result] == [
        (doc_id, "a" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in rows
    ]
    assert all(row.score == 0 for row in result if row.lang_pred == "und")


def test_handles_empty_input_and_training_data(spark):
    prototypes = fit_prototypes(documents(spark, []))
    assert identify_languages(documents(spark, []), prototypes).collect() == []
    predictions = identify_languages(documents(spark, [(1, "word")]), prototypes)
    assert predictions.first().lang_pred == "und"


def test_predictions_and_scores_match_reference(spark, corpus):
    docs = [
        doc for doc in corpus if 100 < doc["n_chars"] < 400 and doc["text"][0].isalpha()
    ][:60]
    df = spark.createDataFrame(
        [(doc["lang"], doc["text"]) for doc in docs], ["lang", "text"]
    )
    profiles = np.array([reference_profile(doc["text"], 128) for doc in docs])
    languages = sorted({doc["lang"] for doc in docs})
    prototypes = np.array(
        [
            profiles[[doc["lang"] == lang for doc in docs]].sum(axis=0)
            for lang in languages
        ]
    )
    cosines = (
        profiles
        @ prototypes.T
        / np.outer(*(np.linalg.norm(v, axis=1) for v in (profiles, prototypes)))
    )
    predictions = identify_languages(df, fit_prototypes(df, 128)).collect()
    assert [row.lang_pred for row in predictions] == [
        languages[n] for n in cosines.argmax(axis=1)
    ]
    assert np.allclose([row.score for row in predictions], cosines.max(axis=1))


def test_every_language_gets_a_prototype(spark):
    rows = [(f"l{n}", random_text(n, 20)) for n in range(1200)]
    df = spark.createDataFrame(rows, "lang string, text string")
    predictions = identify_languages(df, fit_prototypes(df, 256))
    assert predictions.where("lang != lang_pred").isEmpty()
