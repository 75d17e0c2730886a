"""Test phrase counts and collocations against brute force and SQL. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tenantlens.llm import collocations, jobs
from tenantlens.llm.collocations import mine_collocations
from tenantlens.llm.hat_trie import ID_BITS, HatTrie, packed
from tenantlens.llm.phrase_counts import MemoryLimits, count_phrases, count_words
from tenantlens.statements import build_statement
from tests.comparing import assert_rows, query_duckdb
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text


def reference_ngram_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            counts["und" if lang is None else lang].update(
                words[start : start + size]
                for size in (1, 2, 3)
                for start in range(len(words) - size + 1)
            )
    return counts


def reference_collocations(rows, min_count, top_k):
    for lang, freq in reference_ngram_counts(rows).items():
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase for phrase in freq if len(phrase) > 1 and freq[phrase] >= min_count
        }
        nested_bigrams = {
            bigram
            for ngram in candidates
            for bigram in (ngram[:2], ngram[1:])
            if len(ngram) == 3 and 100 * freq[ngram] >= 50 * freq[bigram]
        }
        records = []
        for phrase in candidates - nested_bigrams:
            count, split_counts = freq[phrase], [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [
                1_000_000 * count * count // (left * right)
                for left, right in split_counts
            ]
            score = min(scores)
            records.append(
                (
                    " ".join(phrase),
                    count,
                    *split_counts[scores.index(score)],
                    total_words,
                    score,
                )
            )
        records.sort(key=lambda record: (-record[-1], -record[1], record[0].encode()))
        yield from (
            (lang, rank, *record) for rank, record in enumerate(records[:top_k], 1)
        )


def random_weighted_text(seed, num_words):
    rng = random.Random(seed)
    vocabulary = ["of", "the", "The", "É", "é", "￿", "🙂", "a\x00", "a b", *"abcdefgh"]
    weights = [40, 30, *[3] * (len(vocabulary) - 2)]
    separators = [" "] * 40 + ["  ", "\t", " . ", *".,;:!?\n\v\f\r"]
    return "".join(
        word + rng.choice(separators)
        for word in rng.choices(vocabulary, weights, k=num_words)
    )


RANDOM_CORPUS = [
    (["en", "de x", "und"][seed % 3], random_weighted_text(seed, 40 * seed))
    for seed in range(40)
]


def test_trie_preserves_counts_when_bursting_at_every_depth():
    rng = np.random.default_rng(0)
    trie = HatTrie(slot_bits=4)
    expected = Counter()
    for _ in range(6):
        ids = np.minimum(rng.zipf(1.3, (3, 2000)) - 1, (1 << ID_BITS) - 1)
        ids[:2, :500] = 7
        keys = packed(*ids)
        counts = rng.integers(1, 1 << 40, 2000)
        trie.add(keys, counts)
        for key, count in zip(keys, counts, strict=True):
            expected[key] += count
    assert sorted(zip(*trie.entries(), strict=True)) == sorted(expected.items())
    assert len(expected) < trie.slots() < 8 * len(expected)


@pytest.mark.parametrize(
    "limits", [MemoryLimits(), MemoryLimits(1, 5, 3), MemoryLimits(1, 1000, 0)]
)
def test_counts_do_not_depend_on_spills_or_partitions(spark, limits):
    texts = spark.createDataFrame(RANDOM_CORPUS, "lang string, text string")
    word_counts = count_words(texts)
    expected = [
        (lang, " ".join(phrase), count)
        for lang, counts in reference_ngram_counts(RANDOM_CORPUS).items()
        for phrase, count in counts.items()
        if len(phrase) == 1 or count >= 3
    ]
    assert_rows(
        word_counts.union(count_phrases(texts, word_counts, 3, limits)), expected
    )


@pytest.mark.parametrize("top", [2000, 25])
def test_ranks_match_brute_force(spark, top):
    docs = spark.createDataFrame(RANDOM_CORPUS, "lang string, text string")
    assert_rows(
        mine_collocations(docs, 2, top), reference_collocations(RANDOM_CORPUS, 2, top)
    )


def test_scores_match_hand_computed_values(spark):
    texts = [
        "New York City. " * 2,
        "new\tyork; " * 3,
        "ha ha ha ha",
        "city",
        "new, york",
    ]
    docs = spark.createDataFrame(
        [(None, text) for text in texts], "lang string, text string"
    )
    expected = [
        ("und", 1, "new york", 5, 6, 6, 19, 694_444),
        ("und", 2, "ha ha ha", 2, 4, 3, 19, 333_333),
        ("und", 3, "new york city", 2, 5, 3, 19, 266_666),
    ]
    assert_rows(mine_collocations(docs, min_count=2), expected)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    count = 10**15

    def stub_counts(*rows):
        schema = "lang string, phrase string, count long"
        return lambda *_: spark.createDataFrame(list(rows), schema)

    monkeypatch.setattr(
        collocations,
        "count_words",
        stub_counts(("en", "x", count), ("en", "y", count + 1)),
    )
    monkeypatch.setattr(
        collocations, "count_phrases", stub_counts(("en", "x y", count))
    )
    result = mine_collocations(documents(spark, []))
    assert_rows(
        result, [("en", 1, "x y", count, count, count + 1, 2 * count + 1, 999_999)]
    )


def test_handles_edge_case_rows_and_text_exceeding_batch_size(spark):
    rows = [*EDGE_CASE_ROWS, (10, " ".join([random_text(1, 997)] * 600))]
    docs = documents(spark, rows, clashing=True)
    expected = reference_collocations(docs.select("lang", "text").collect(), 2, 2000)
    assert_rows(mine_collocations(docs, min_count=2), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "alone")]])
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert mine_collocations(documents(spark, rows), min_count=1).count() == 0


def test_job_matches_sql_statement(spark, corpus_dir):
    expected = query_duckdb(corpus_dir, build_statement("phrase_collocations"))
    assert len(expected) > 500
    assert_rows(jobs.phrase_collocations(spark, corpus_dir), expected)
