"""Test the document quality rules."""

import math
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
import regex
from pyspark.sql.functions import lit

from tenantlens.llm.corpus import read_table
from tenantlens.llm.jobs import document_quality
from tenantlens.llm.quality import (
    fit_reference_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, plain_words, random_text

BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
CHAR_CLASS_PATTERNS = [
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    " ",
    r"[\p{Lu}\p{Lt}\p{N}]",
    r"(?! )[\t-\r\p{Z}]",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]""",
    "[!?¡¿！？]",
]


def reference_metrics(text):
    words = plain_words(text)
    lines = [line for line in (text or "").split("\n") if plain_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    ]


def reference_char_distribution(text):
    counts = [len(regex.findall(pattern, text)) for pattern in CHAR_CLASS_PATTERNS]
    return [count / len(text) for count in (*counts, len(text) - sum(counts))]


def reference_baseline(texts):
    def round_half_up(value):
        return float(Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP))

    medians = np.median(
        [[*map(round_half_up, reference_char_distribution(text))] for text in texts],
        axis=0,
    )
    diverse_docs = [words for words in map(plain_words, texts) if len(set(words)) >= 25]
    scaled_freqs = Counter()
    for words in diverse_docs:
        scaled_freqs.update(
            {word: n * (10**7 // len(words)) for word, n in Counter(words).items()}
        )
    common_words = sorted(
        sorted(
            filter(str.isalpha, scaled_freqs),
            key=lambda word: (-scaled_freqs[word], word),
        )[:16]
    )
    word_shares = [
        scaled_freqs[word] / 10**7 / len(diverse_docs) for word in common_words
    ]
    return (
        list(medians / medians.sum()),
        common_words,
        [*word_shares, 1 - sum(word_shares)],
    )


def reference_js_distance(left, right):
    pairs = [*zip(left, right, strict=True), *zip(right, left, strict=True)]
    return math.sqrt(
        max(0, sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p > 0) / 2)
    )


@pytest.fixture(scope="module")
def references(spark, corpus_dir):
    return fit_reference_profiles(read_table(spark, corpus_dir, "documents"))


def test_jensen_shannon_distance(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    df = spark.createDataFrame(pairs, "p array<double>, q array<double>")
    actual = [
        row[0] for row in df.select(jensen_shannon_distance(df.p, df.q)).collect()
    ]
    assert actual == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_job_matches_reference_metrics_and_quality_labels(
    spark, corpus_dir, corpus, ratings, capsys
):
    result = document_quality(spark, corpus_dir)
    rows = {row.doc_id: row for row in result.collect()}
    for doc in corpus:
        assert [
            rows[doc["doc_id"]][name] for name in BASE_COLUMNS
        ] == reference_metrics(doc["text"])
    assert not any(row.kept for row in rows.values() if row.base_failed)
    labeled = [(label, rows[doc_id]) for doc_id, label in ratings.items()]
    confusion_matrix = Counter(
        (label, row.kept) for label, row in labeled if not row.base_failed
    )
    assert confusion_matrix[1, False] == 0
    assert (
        confusion_matrix[0, False] >= 20 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 10
    )
    result.explain()
    assert not re.search(r"Python|Arrow|\bExchange", capsys.readouterr().out)


def test_unknown_languages_use_nearest_reference_profile(
    spark, corpus, ratings, references
):
    good_docs = [
        doc for doc in corpus if ratings.get(doc["doc_id"]) and doc["n_chars"] > 1000
    ]
    docs = documents(spark, [(doc["doc_id"], doc["text"]) for doc in good_docs])
    rows = evaluate_quality(
        docs.withColumn("lang", lit(None).cast("string")), references
    ).collect()
    assert [(row.reference_lang, row.kept) for row in rows] == [
        (doc["lang"], True) for doc in good_docs
    ]


def test_rejects_on_either_word_or_character_class_distance(
    spark, corpus, ratings, references
):
    en_profile = references.where("lang = 'en'").first()
    good_texts = [
        doc["text"]
        for doc in corpus
        if ratings.get(doc["doc_id"]) and doc["lang"] == "en"
    ]
    words = plain_words(max(good_texts, key=len))
    # Corrupt the text in two ways: drop its common words, or append digits to all other words.
    without_common = " ".join(
        word for word in words if word not in en_profile.common_words
    )
    with_digits = " ".join(
        word if word in en_profile.common_words else word + "2468" for word in words
    )
    corrupted = documents(spark, [(1, without_common), (2, with_digits)])
    first, second = evaluate_quality(corrupted, references).collect()
    assert not first.kept and first.class_distance < 0.1 < first.word_distance
    assert not second.kept and second.word_distance < 0.1 < second.class_distance


def test_handles_edge_case_rows(spark, references):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b\n\n \na b\n \na b\r\nc"),
        (21, "a a a a"),
        (22, "a a a"),
    ]
    docs = documents(spark, rows, clashing=True)
    for profiles in (references, fit_reference_profiles(docs), references.limit(0)):
        result = evaluate_quality(docs, profiles).collect()
        assert [[row[name] for name in BASE_COLUMNS] for row in result] == [
            reference_metrics(text) for _, text in rows
        ]
    assert all(row.kept != row.base_failed and row.words == "extra" for row in result)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    references = fit_reference_profiles(docs)
    assert references.collect() == evaluate_quality(docs, references).collect() == []


def test_profiles_and_filter_decisions_match_reference(
    spark, corpus_dir, corpus, references
):
    expected = {}
    for profile in references.collect():
        docs = [doc for doc in corpus if doc["lang"] == profile.lang and doc["text"]]
        class_shares, common_words, word_shares = reference_baseline(
            [doc["text"] for doc in docs]
        )
        assert (profile.documents, profile.common_words) == (len(docs), common_words)
        assert profile.class_shares == pytest.approx(class_shares, abs=1e-9)
        assert profile.word_shares == pytest.approx(word_shares)
        for doc in docs:
            words = plain_words(doc["text"])
            if reference_metrics(doc["text"])[-1]:
                expected[doc["doc_id"]] = (None, None, False)
                continue
            doc_shares = [words.count(word) / len(words) for word in common_words]
            word_distance = reference_js_distance(
                [*doc_shares, 1 - sum(doc_shares)], word_shares
            )
            class_distance = reference_js_distance(
                reference_char_distribution(doc["text"]), class_shares
            )
            noise = len(words) ** -0.5
            scaled_distance = math.hypot(
                word_distance / (0.2 + 2 * noise), class_distance / (0.15 + 0.9 * noise)
            )
            expected[doc["doc_id"]] = (
                word_distance,
                class_distance,
                scaled_distance**2 <= max(1, 16 / len(docs)),
            )
    for row in document_quality(spark, corpus_dir).collect():
        expected_row = expected.get(row.doc_id, (None, None, False))
        assert (row.word_distance, row.class_distance, row.kept) == pytest.approx(
            expected_row, abs=1e-6
        )


def test_keeps_good_documents_across_many_low_resource_languages(
    spark, corpus, ratings
):
    good_docs = [
        doc
        for doc in corpus
        if ratings.get(doc["doc_id"]) and not reference_metrics(doc["text"])[-1]
    ]
    german_texts = [doc["text"] for doc in good_docs if doc["lang"] == "de"]
    rows = [(doc["text"], "en") for doc in good_docs if doc["lang"] == "en"]
    rows += [(text, f"de-{size}") for size in (2, 3, 9) for text in german_texts[:size]]
    rows += [(german_texts[n % len(german_texts)], f"dialect-{n}") for n in range(300)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    result = evaluate_quality(docs, fit_reference_profiles(docs)).collect()
    assert [(row.reference_lang, row.kept) for row in result] == [
        (lang, True) for _, lang in rows
    ]


def test_common_words_include_long_words_and_profile_ties_break_by_language(spark):
    text = " ".join(f"{word} {'ы' * 20}" for word in random_text(1, 60).split())
    docs = spark.createDataFrame(
        [(text, "b"), (text, "a"), (text, None)], ["text", "lang"]
    )
    references = fit_reference_profiles(docs)
    assert "ы" * 20 in references.first().common_words
    assert [
        row.reference_lang for row in evaluate_quality(docs, references).collect()
    ] == list("baa")
