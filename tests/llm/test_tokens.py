"""Test BPE encoding and token files against the tokenizers library."""

import hashlib
import json
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from tenantlens.llm import bpe
from tenantlens.llm.jobs import bpe_round_trip, token_export
from tenantlens.llm.token_files import read_token_files, write_token_files
from tenantlens.llm.vocabulary import encode_texts, encode_words, load_tokenizer
from tests.llm.samples import EDGE_CASE_ROWS, documents


def make_edge_case_texts(count):
    """Generate synthetic texts that exercise the pre-tokenizer regex's special cases."""
    fragments = [*"  \n\n\t\r.,!?'sa1é漢\x00\x1c\x85\xa0᠎ 　́½🙂<", "'ll", "'S", "the"]
    rng = random.Random(1)
    rare_fragments = ["<|endoftext|>", "\U00011f04", "\U0001e4f0", "\U000e0fff"]
    return [
        "".join(rng.choices(fragments + rare_fragments * (n % 2), k=n % 40))
        for n in range(count)
    ]


def test_encoding_with_word_cache_matches_reference(tokenizer, plain_ids):
    texts, word_cache = make_edge_case_texts(4000), {}
    for batch in (texts[:1], texts[:2500], texts[1500:], []):
        encoded = encode_texts(tokenizer, pa.array(batch, pa.string()), word_cache)
        assert encoded.to_pylist() == [*map(plain_ids, batch)]


def test_word_encoding_matches_reference_across_unicode_scripts(tokenizer, plain_ids):
    code_points = [
        *range(1, 0x600),
        *range(0x3000, 0x3100),
        0x4E00,
        0x9FA5,
        0xAC00,
        0xD7A3,
    ]
    words = [
        f" the{chr(code_point)}{suffix}"
        for code_point in code_points
        for suffix in ("", "s")
    ]
    assert encode_words(tokenizer, pa.array(words)).to_pylist() == [
        *map(plain_ids, words)
    ]


def test_rejects_tokenizer_that_adds_prefix_space(tokenizer, tmp_path):
    definition = json.loads(tokenizer.to_str())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(str(tmp_path / "prefixed.json"))


def test_round_trip_job(spark, corpus_dir, corpus, plain_ids):
    def compute_sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in corpus:
        ids = plain_ids(doc["text"])
        serialized_ids = ",".join(map(str, ids))
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                compute_sha256(serialized_ids),
                compute_sha256(doc["text"]),
            )
        )
    assert sorted(map(tuple, bpe_round_trip(spark, corpus_dir).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("frequent_words", [0, 30, 500_000])
def test_edge_case_rows_round_trip_through_both_joins(
    spark, tokenizer, plain_ids, frequent_words
):
    rows = [*EDGE_CASE_ROWS, *enumerate(make_edge_case_texts(1500), 100)]
    encoded_df = bpe.encode(
        documents(spark, rows, clashing=True), tokenizer, frequent_words
    )
    result = bpe.decode(encoded_df, tokenizer).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.text, row.word) for row in result
    ) == Counter(
        (doc_id, tuple(plain_ids(text)), text or "", "extra") for doc_id, text in rows
    )


def test_decodes_arbitrary_token_ids(spark, tokenizer):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(300), 50256, 60_000], k=12) for _ in range(2000)]
    id_lists.append([tokenizer.token_to_id(token) for token in "íłĢ"])
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, 64, -1]]], "ids array<int>"
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.text for row in bpe.decode(ids_df, tokenizer).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_encodes_and_decodes_empty_table(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_export_job_and_lookup_by_doc_id(
    spark, corpus_dir, corpus, plain_ids, output_dir
):
    expected, ids_by_doc, token_offset = [], {}, 0
    for doc in sorted(corpus, key=lambda doc: doc["doc_id"]):
        ids = ids_by_doc[doc["doc_id"]] = [*plain_ids(doc["text"]), 0]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc["doc_id"], token_offset, len(ids), checksum))
        token_offset += len(ids)
    exported_df = token_export(spark, corpus_dir, output_dir=output_dir)
    assert sorted(map(tuple, exported_df.collect())) == expected

    output_path = Path(output_dir)
    assert (
        sum(part.stat().st_size for part in output_path.glob("*.tokens"))
        < 0.75 * 2 * token_offset
    )
    selected_rows = read_token_files(spark, output_dir, [7, 500, 10**6]).collect()
    assert {row.doc_id: row.ids for row in selected_rows} == {
        7: ids_by_doc[7],
        500: ids_by_doc[500],
    }

    assert (output_path / "dictionary").stat().st_size > 1000
    (output_path / "dictionary").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_files(spark, output_dir)


def test_token_files_round_trip_edge_case_rows(spark, tokenizer, plain_ids, tmp_path):
    output_path = str(tmp_path / "with space%20")
    docs_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    write_token_files(docs_df, output_path, tokenizer, end_id=70_000)
    # Simulate a truncated file left behind by a failed task attempt.
    Path(output_path, "part-00000000-999999.tokens").write_bytes(b"cut sho")
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    result = read_token_files(spark, output_path).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in result] == [
        (doc_id, [*plain_ids(text), 70_000]) for doc_id, text in sorted_rows
    ]
    assert result[-1].start == sum(len(row.ids) for row in result[:-1])
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_path, tokenizer)


def test_trains_compression_dictionary_when_all_documents_are_long(
    spark, tokenizer, corpus, output_dir
):
    texts = [" ".join(doc["text"] for doc in corpus[n:300:3]) for n in range(3)]
    write_token_files(documents(spark, enumerate(texts)), output_dir, tokenizer)
    assert Path(output_dir, "dictionary").stat().st_size == 32 << 10


def test_rejects_output_path_on_hadoop_only_filesystem(spark, tokenizer, tmp_path):
    mount_config_key = "fs.viewfs.mounttable.tokens.link./data"
    spark._jsc.hadoopConfiguration().set(mount_config_key, tmp_path.as_uri())
    with pytest.raises(ValueError, match="Arrow"):
        write_token_files(
            documents(spark, EDGE_CASE_ROWS), "viewfs://tokens/data/out", tokenizer
        )
    assert list(tmp_path.iterdir()) == []


def test_token_files_round_trip_empty_table(spark, tokenizer, output_dir, caplog):
    write_token_files(documents(spark, []), output_dir, tokenizer)
    assert "without a dictionary" in caplog.text
    assert read_token_files(spark, output_dir).collect() == []
