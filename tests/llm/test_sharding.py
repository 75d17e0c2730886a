"""Test size-balanced shard assignment."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq

from tenantlens.llm.jobs import document_shards
from tenantlens.llm.sharding import assign_shards
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text


def shard_sizes(rows):
    """Return each shard's size in bytes after asserting that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_job_balances_and_writes_shards(spark, corpus_dir, corpus, output_dir):
    rows = document_shards(spark, corpus_dir, shard_dir=output_dir).collect()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in corpus}
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    sizes = shard_sizes(rows)
    mean_shard_size = sum(sizes.values()) / 24
    max_doc_size = max(row.size for row in rows)
    assert sorted(sizes) == list(range(24))
    assert all(
        abs(size - mean_shard_size) <= max_doc_size + 0.03 * mean_shard_size
        for size in sizes.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )

    files = sorted(Path(output_dir, "shard=5").glob("*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [
        row.doc_id for row in sorted(rows, key=lambda r: r.slot) if row.shard == 5
    ]


def test_splits_oversized_duplicate_group(spark):
    rows = [(n, random_text(n if n % 3 else 0, 12 + n % 3)) for n in range(9000)]
    docs_df = documents(spark, rows)
    result = assign_shards(docs_df, 12, ranges_per_shard=32).collect()
    sizes = shard_sizes(result).values()
    assert len(sizes) == 12 and max(sizes) < 1.12 * min(sizes)
    repartitioned_result = assign_shards(
        docs_df.repartition(7), 12, ranges_per_shard=32
    ).collect()
    assert sorted(repartitioned_result) == sorted(result)


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, *[(50, "same " * 200)] * 400]
    result = assign_shards(documents(spark, rows, clashing=True), 24).collect()
    assert Counter(
        (row.doc_id, row.text, row.size, row.key) for row in result
    ) == Counter(
        (doc_id, text, len((text or "").encode()) + 8, "extra") for doc_id, text in rows
    )
    assert shard_sizes(result).keys() <= set(range(24))
    assert len({row.shard for row in result if row.doc_id == 50}) == 1


def test_handles_single_row_and_empty_table(spark):
    assert assign_shards(documents(spark, [(1, None)]), 1).first()[-3:] == (8, 0, 0)
    assert assign_shards(documents(spark, []), 24).collect() == []


def test_duplicate_groups_that_fit_in_a_shard_are_not_split(spark):
    group_sizes = [*(20 + n * 7 % 81 for n in range(300)), 600, 700, 4000, *[1] * 3000]
    texts = [
        f"{group:08d}" for group, count in enumerate(group_sizes) for _ in range(count)
    ]
    result = assign_shards(documents(spark, enumerate(texts)), 24).collect()
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in result}
    )
    assert [text for text in shards_per_text if shards_per_text[text] > 1] == [
        f"{group_sizes.index(4000):08d}"
    ]
    sizes = shard_sizes(result).values()
    assert len(sizes) == 24 and max(sizes) < 1.12 * min(sizes)


def test_shards_and_slots_match_reference_range_partitioning(spark):
    docs_df = documents(spark, [(n, random_text(n, 30 + n % 10)) for n in range(400)])
    keyed_df = docs_df.selectExpr("xxhash64(text)", "doc_id", "octet_length(text) + 8")
    _, doc_ids, sizes = zip(*sorted(keyed_df.collect()), strict=True)
    expected, next_slot = {}, Counter()
    for doc_id, size, end_offset in zip(doc_ids, sizes, accumulate(sizes), strict=True):
        shard = int((end_offset - size / 2) * 5 / sum(sizes))
        expected[doc_id] = (shard, next_slot[shard])
        next_slot[shard] += 1
    result = assign_shards(docs_df, 5, ranges_per_shard=1000).collect()
    assert {row.doc_id: (row.shard, row.slot) for row in result} == expected
