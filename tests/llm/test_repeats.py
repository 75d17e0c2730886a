"""Test suffix array construction and repeated passage removal."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenantlens.llm.jobs import repeated_passages
from tenantlens.llm.repeats import remove_repeats
from tenantlens.llm.suffix_arrays import permuted_lcp_array, suffix_array
from tests.llm.samples import EDGE_CASE_ROWS, documents, edited, random_text


def assert_suffix_and_lcp_arrays(data):
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in pairwise(suffix_order)
    ]
    assert (
        permuted_lcp_array(data, suffix_order)[suffix_order].tolist()
        == [0, *expected_lcp][: len(data)]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 97, 255]), max_size=80).map(bytes))
def test_suffix_arrays_of_small_strings(data):
    assert_suffix_and_lcp_arrays(data)


@pytest.mark.parametrize(
    "data",
    [
        b"a" * 900,
        b"ab" * 700,
        random_text(1, 150).encode() * 3,
        bytes(random.Random(2).choices(b"aab", k=20_000)),
    ],
    ids=["run", "periodic", "copies", "random"],
)
def test_suffix_arrays_with_large_buckets(data):
    assert_suffix_and_lcp_arrays(data)


def reference_repeat_removal(texts, length):
    """Yield each text's removed spans and retained bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[n : n + length] for n in range(len(data) - length + 1)]
        for data in encoded
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(encoded, windows, strict=True):
        removal_mask = bytearray(len(data))
        for start, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield tuple((run[0], run[-1] + 1) for run in runs), kept_bytes


def assert_matches_reference_removal(spark, rows, length, **options):
    result = remove_repeats(
        documents(spark, rows, clashing=True), length, **options
    ).collect()
    expected = zip(
        rows, reference_repeat_removal([text for _, text in rows], length), strict=True
    )
    assert Counter(
        (
            (row.doc_id, row.text),
            (tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes)),
        )
        for row in result
    ) == Counter(expected)
    assert all(row.offset == row.data == row.id == "extra" for row in result)


def test_job_matches_brute_force_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    removals = reference_repeat_removal([doc.text for doc in docs], 200)
    expected = []
    for doc, (spans, kept_bytes) in zip(docs, removals, strict=True):
        size = len(doc.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc.doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert sorted(map(tuple, repeated_passages(spark, data_dir).collect())) == sorted(
        expected
    )


def test_handles_edge_case_rows_and_minimum_length_boundary(spark):
    passage = random_text(20, 100).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"<{passage[:200]}>"),
        (21, f"[{passage[:200]}]"),
        (22, f"<{passage[250:449]}>"),
        (23, f"[{passage[250:449]}]"),
        (24, passage[:100]),
        (25, passage[100:200]),
        (26, "z" * 200),
        (27, "y" * 201),
        (28, f"{random_text(21, 60)} | {random_text(22, 9)} | {random_text(21, 60)}"),
        (29, random_text(5, 40_000)[-300:]),
    ]
    assert_matches_reference_removal(spark, rows, 200)


def test_finds_all_repeats_across_salted_shards(spark):
    shared_passage = random_text(30, 12)
    rows = [
        (n, f"{random_text(n % 70, 6)} {shared_passage} {random_text(100 + n % 55, 6)}")
        for n in range(90)
    ]
    rows += [
        (100 + n, edited(random_text(31, 60), n // 2, 3) + random_text(n, 2))
        for n in range(40)
    ]
    assert_matches_reference_removal(spark, rows, 32, copies_per_shard=8)


def test_handles_periodic_text_and_coincidental_matches(spark):
    rng = random.Random(3)

    def make_periodic_segment():
        return "".join(rng.choices("abé", k=rng.randint(1, 9))) * rng.choice(
            [1, 1, 2, 5]
        )

    rows = [
        (n, "".join(make_periodic_segment() for _ in range(n % 9))) for n in range(600)
    ]
    assert_matches_reference_removal(spark, rows, 21, copies_per_shard=32)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
