"""Test the Jaccard similarity join and connected components against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tenantlens.llm.components import connected_components
from tenantlens.llm.jaccard import (
    SimilarityConfig,
    build_column_blocks,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tenantlens.llm.jobs import near_duplicate_texts
from tenantlens.llm.shingles import overlap_counts, shingle_sets
from tenantlens.scratch import Scratch
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    reference_connected_components,
    plain_words,
    random_text,
)


def reference_shingles(text, size=5):
    words = [word.encode().lower() for word in plain_words(text)]
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def reference_similar_pairs(rows, threshold_pct=75, shingle_size=5):
    doc_shingles = [
        (doc_id, reference_shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        min_size, max_size = sorted(map(len, (left, right)))
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                yield left_id, right_id, overlap / (min_size + max_size - overlap)


def reference_clusters(rows, threshold_pct=75, shingle_size=5):
    edges = [
        pair[:2] for pair in reference_similar_pairs(rows, threshold_pct, shingle_size)
    ]
    component_ids = reference_connected_components(
        [doc_id for doc_id, _ in rows], edges
    )
    return Counter(
        (doc_id, len(reference_shingles(text, shingle_size)), component_ids[doc_id])
        for doc_id, text in rows
    )


def make_near_threshold_rows():
    """Build groups just above and below the similarity threshold, plus a sliding-window chain."""
    texts = [edited(random_text(n % 3, 100), n, n % 5) for n in range(150)]
    chain_words = random_text(4, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{random_text(5, 40)} {random_text(200 + n, n)}" for n in range(20)]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def test_distinct_words_have_distinct_shingle_hashes():
    word_specs = product(range(11), "abB\0Éé", range(11))
    words = ["a" * left + middle + "a" * right for left, middle, right in word_specs]
    sets = shingle_sets(pa.array(words), 5)
    assert len({int(shingles[0]) for shingles in sets}) == len(
        {word.encode().lower() for word in words}
    )


def test_overlap_counts_for_sparse_and_dense_columns():
    rng = random.Random(3)
    sets = [
        {*rng.sample(range(20), 9), *rng.sample(range(3000), 30)} for _ in range(210)
    ]
    lists = pa.array([sorted(shingles) for shingles in sets])
    expected = [[len(left & right) for right in sets[90:]] for left in sets[:90]]
    assert overlap_counts(lists[:90], lists[90:]).tolist() == expected


def test_job_matches_all_pairs_reference(spark, corpus_dir, corpus):
    expected = reference_clusters([(doc["doc_id"], doc["text"]) for doc in corpus])
    assert (
        Counter(map(tuple, near_duplicate_texts(spark, corpus_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("percent, size", [(75, 5), (90, 2)])
def test_block_striping_preserves_groups(spark, percent, size):
    rows = make_near_threshold_rows()
    groups = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(percent, size, stripe_rows=4)
    )
    assert Counter(map(tuple, groups.collect())) == reference_clusters(
        rows, percent, size
    )


def test_similar_pairs_for_distinct_texts_and_exact_duplicate(spark):
    rows = list(
        {text: (doc_id, text) for doc_id, text in make_near_threshold_rows()}.values()
    )
    pairs = find_similar_pairs(
        documents(spark, [*rows, (999, rows[0][1])]), SimilarityConfig(stripe_rows=16)
    )
    assert set(map(tuple, pairs.collect())) == {
        *reference_similar_pairs(sorted(rows)),
        (rows[0][0], 999, 1.0),
    }


def test_handles_edge_case_rows_and_exact_threshold(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c d e f g"),
        (21, "A\tB\nC d e f g h"),
        (22, "p q r s t u"),
        (23, "p q r s t u v"),
        (24, "Few Words"),
        (25, " few  words "),
        (26, "É"),
        (27, "é"),
        (28, random_text(8, 70)),
        (29, random_text(9, 75)),
        (30, edited(random_text(5, 40_000), 1, 500)),
        (31, ""),
    ]
    result = find_near_duplicate_groups(documents(spark, rows, clashing=True)).collect()
    assert Counter(map(tuple, result)) == reference_clusters(rows)
    duplicates = {
        row.doc_id: row.component_id for row in result if row.doc_id != row.component_id
    }
    assert duplicates == {21: 20, 25: 24, 28: 7, 30: 5}


def test_frequent_shingle_does_not_skew_block_sizes(spark):
    text_expr = "IF(id % 3 > 0, 'the very same five words', concat('own words of ', id)) AS text"
    blocks = build_column_blocks(
        spark.range(300_000).selectExpr("id AS doc_id", text_expr), SimilarityConfig()
    )
    block_sizes = blocks.groupBy("block").agg(
        expr("sum(size(shingles) + size(common)) AS entries")
    )
    largest, median = block_sizes.selectExpr("max(entries)", "median(entries)").first()
    assert largest < 1.3 * median


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_groups_do_not_depend_on_arrow_batch_size(spark, with_settings, batch_rows):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    groups = find_near_duplicate_groups(documents(spark, make_near_threshold_rows()))
    assert Counter(map(tuple, groups.collect())) == reference_clusters(
        make_near_threshold_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [*pairwise(chain), *((2000, leaf) for leaf in range(1000, 1400))]
    with Scratch(spark) as scratch:
        edges_df = spark.createDataFrame(edges, "node long, root long")
        actual = dict(connected_components(edges_df, scratch).collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}
